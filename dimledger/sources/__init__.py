"""Reading and writing tables: fixed-schema readers, table creation, atomic publishing."""
