import os

import pytest


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: missing ids and texts, repeats, an extra column with an awkward name."""
    long = " ".join(f"w{i % 97}x{i % 89}" for i in range(9000))
    rows = [(1, "One two THREE"), (2, "one two three"), (3, ""), (4, None), (None, "no id"), (None, None), (5, long), (6, long), (5, long), (7, "Ω ünï x\x1cy  z"), (8, "one two three")]
    return spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, digest string")
