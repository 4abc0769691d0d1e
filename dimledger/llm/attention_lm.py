"""Scoring texts with a causal self-attention language model over subword ids.

The model sees the subword ids before, each with an embedding of its own, and predicts the next
in two steps. The ids are dealt to classes of about equal weight by their counts in all training
texts. Counts say how often each class follows the id just before, and attention over all ids before
learns how far the text at hand departs from that. Which id of the class it is depends, by counts, on
the class of the id just before. A word that ended there counts as a kind of its own. Each task trains on windows of the training texts it
holds, and the weights are averaged over tasks, an embedding over the tasks that met its id. For scoring, a text is cut into overlapping
windows, and each id is scored once, in the window that shows it enough of what came before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.llm.shared import fold, stored
from dimledger.llm.word_blocks import flat, word_blocks
from dimledger.llm.words import encoder, gather, sums_by_text

WINDOW, CONTEXT = 32, 8
CLASSES, DIM, HIDDEN = 256, 16, 32
BATCH = 64
#: Windows in one step of training, and the first step's size.
STEP, RATE = 16, 0.02
#: Counts after one kind of id weigh against those after all kinds as if these were so many more.
PRIOR = 5.0
FOLDS, HELD_OUT = 7, 2
#: Each round of training takes its share of every text's windows; together they take all.
ROUNDS = 2


def split_words(text: str) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def shapes(ids: int) -> dict[str, tuple[int, ...]]:
    """Weights for so many subword ids and a mark before the first; every size is a multiple of DIM."""
    square = (DIM, DIM)
    return {"embed": (ids + 1, DIM), "place": (WINDOW, DIM), "q": square, "k": square, "v": square, "o": square, "in": (DIM, HIDDEN), "out": (HIDDEN, CLASSES), "bias": (CLASSES,)}


class Attention:
    """One causal attention layer and one hidden layer; weights in one flat vector. To what
    they give, row ``rows[id]`` of ``follow`` is added: the log-probability of every class after it."""

    def __init__(self, flat_weights: np.ndarray, follow: np.ndarray, rows: np.ndarray):
        self.follow, self.rows, self.flat, self.p, at = follow, rows, flat_weights.astype(np.float32), {}, 0
        others = sum(int(np.prod(shape)) for shape in shapes(-1).values())
        for name, shape in shapes((len(flat_weights) - others) // DIM - 1).items():
            size = int(np.prod(shape))
            self.p[name] = self.flat[at : at + size].reshape(shape)
            at += size

    @staticmethod
    def start(ids: int) -> np.ndarray:
        rng = np.random.default_rng(3)
        parts = [rng.standard_normal(s) / np.sqrt(s[0] if len(s) > 1 and s[0] in (DIM, HIDDEN) else 8) for s in list(shapes(ids).values())[:-1]]
        # An id that training never meets then says next to nothing.
        parts[0] *= 0.1
        parts[-1] *= 0.1
        return np.concatenate([*(p.ravel() for p in parts), np.zeros(CLASSES)]).astype(np.float32)

    def forward(self, inputs: np.ndarray, keep: bool = False):
        """Log-probabilities of every class at every place of windows x places subword ids."""
        p, length = self.p, inputs.shape[1]
        x = p["embed"][inputs] + p["place"][:length]
        q, k, v = x @ p["q"], x @ p["k"], x @ p["v"]
        raw = q @ k.transpose(0, 2, 1) / np.float32(np.sqrt(DIM)) + np.triu(np.full((length, length), -1e9, np.float32), 1)
        share = np.exp(raw - raw.max(axis=2, keepdims=True))
        share /= share.sum(axis=2, keepdims=True)
        seen = share @ v
        h = x + seen @ p["o"]
        hidden = np.tanh(h @ p["in"])
        logits = hidden @ p["out"] + p["bias"] + self.follow[self.rows[inputs]]
        logits -= logits.max(axis=2, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=2, keepdims=True))
        return logits, (inputs, x, q, k, v, share, seen, h, hidden) if keep else None

    def gradient(self, kept, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient for the loss's slope at every logit, of the flat weights in rows of DIM: the
        numbers of the rows that have one (embeddings of the ids seen, all else), and their values."""
        inputs, x, q, k, v, share, seen, h, hidden = kept
        p, flat2 = self.p, lambda a: a.reshape(-1, a.shape[-1])
        g = {"out": flat2(hidden).T @ flat2(error), "bias": flat2(error).sum(axis=0)}
        to_hidden = (error @ p["out"].T) * (1 - hidden**2)
        g["in"] = flat2(h).T @ flat2(to_hidden)
        to_h = to_hidden @ p["in"].T
        g["o"] = flat2(seen).T @ flat2(to_h)
        to_seen = to_h @ p["o"].T
        to_share, to_v = to_seen @ v.transpose(0, 2, 1), share.transpose(0, 2, 1) @ to_seen
        to_raw = share * (to_share - (share * to_share).sum(axis=2, keepdims=True)) / np.float32(np.sqrt(DIM))
        to_q, to_k = to_raw @ k, to_raw.transpose(0, 2, 1) @ q
        g["q"], g["k"], g["v"] = flat2(x).T @ flat2(to_q), flat2(x).T @ flat2(to_k), flat2(x).T @ flat2(to_v)
        to_x = to_h + to_q @ p["q"].T + to_k @ p["k"].T + to_v @ p["v"].T
        g["place"] = np.zeros_like(p["place"])
        g["place"][: inputs.shape[1]] = to_x.sum(axis=0)
        order = np.argsort(inputs, axis=None, kind="stable")
        ids, first = np.unique(inputs.ravel()[order], return_index=True)
        embed = np.add.reduceat(flat2(to_x)[order], first)
        others = np.concatenate([g[name].ravel() for name in p if name != "embed"]).reshape(-1, DIM)
        return np.concatenate([ids, len(p["embed"]) + np.arange(len(others))]), np.concatenate([embed, others])


@dataclass
class LanguageModel:
    """The tables are in half precision, which is exact to about 0.004 in a log-probability."""

    weights: np.ndarray
    #: Log-probabilities of every class, and which row of them holds after each id and after
    #: the mark before the first.
    follow: np.ndarray
    rows: np.ndarray
    #: Class of every subword id.
    classes: np.ndarray
    #: What an id is as the one before the next: its class, or CLASSES when it ends a word.
    leads: np.ndarray
    #: Log-probabilities within a class after each kind of id before, and each id's column.
    within: np.ndarray
    columns: np.ndarray


def deal_classes(counts: np.ndarray) -> np.ndarray:
    """Classes of about equal weight in order of falling count. Each id counts a little more
    often than it occurs."""
    weight = counts + 0.1
    order = np.argsort(-weight, kind="stable")
    before = np.cumsum(weight[order]) - weight[order]
    classes = np.zeros(len(counts), np.int64)
    classes[order] = np.minimum(CLASSES - 1, before / weight.sum() * CLASSES).astype(np.int64)
    return classes


def class_after(pairs: np.ndarray) -> np.ndarray:
    """Log-probability of each class after each kind of id, from counts of kinds x classes."""
    share = pairs.sum(axis=0) + 0.1
    return np.log((pairs + PRIOR * share / share.sum()) / (pairs.sum(axis=1, keepdims=True) + PRIOR)).astype(np.float16)


def within_classes(classes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log-probability of each id within its class after each kind of id before, from the
    counts ``pairs`` (kinds x ids). Where a kind is rare, the counts after all kinds decide."""
    weight = pairs.sum(axis=0) + 0.1
    share = weight / np.bincount(classes, weight, CLASSES)[classes]
    found = np.empty(pairs.shape, np.float16)
    for kind, row in enumerate(pairs):
        found[kind] = np.log((row + PRIOR * share) / (np.bincount(classes, row, CLASSES)[classes] + PRIOR))
    return found


def learn_counts(count: Callable[[np.ndarray, np.ndarray], np.ndarray], opening: np.ndarray) -> LanguageModel:
    """A model whose attention is still untrained. ``count`` counts kinds before x kinds of
    ids; ``opening`` says of each id, and of the mark before the first, if a word begins after it."""
    every = np.arange(len(opening))
    totals = count(np.zeros_like(every), every[:-1])[0]
    classes = deal_classes(totals)
    # Ids after which a word begins share one row, as do ids never met; of the latter, those of
    # one class share a column. The tables then grow with the ids in use.
    own = ~opening & np.append(totals > 0, False)
    rows = np.where(own, np.cumsum(own) - 1, own.sum())
    _, first, columns = np.unique(np.where(totals > 0, every[:-1], -1 - classes), return_index=True, return_inverse=True)
    leads = np.where(opening, CLASSES, np.append(classes, CLASSES))
    within = within_classes(classes, count(leads, every[:-1]))[:, first]
    return LanguageModel(Attention.start(len(classes)), class_after(count(rows, classes)), rows, classes, leads, within, columns)


def text_log10(model: LanguageModel, net: Attention, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The model's log10 probability of each text; ``ids`` holds the texts end to end."""
    classes = model.classes[ids]
    # The id before each one; a mark of its own before the first.
    begin = (np.cumsum(lengths) - lengths)[lengths > 0]
    before, leads = np.roll(ids.astype(np.int64), 1), np.roll(model.leads[ids], 1)
    before[begin], leads[begin] = len(model.classes), CLASSES
    hop = WINDOW - CONTEXT
    per_text = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // hop)), 0)
    text = np.repeat(np.arange(len(lengths)), per_text)
    within = gather(np.zeros(len(lengths), np.int64), per_text) * hop
    first, size = (np.cumsum(lengths) - lengths)[text] + within, np.minimum(WINDOW, lengths[text] - within)
    found, step = np.zeros(len(ids)), np.arange(WINDOW)
    for at in range(0, len(first), BATCH):
        f, s, w = first[at : at + BATCH, None], size[at : at + BATCH, None], within[at : at + BATCH, None]
        place = np.where(step < s, f + step, f)
        logits, _ = net.forward(before[place])
        new = (step < s) & ((w == 0) | (step >= CONTEXT))
        found[place[new]] = np.take_along_axis(logits, classes[place][:, :, None], axis=2)[:, :, 0][new]
    return sums_by_text(found + model.within[leads, model.columns[ids]], lengths) / np.log(10)


class Trainer:
    """Adam steps from the model's weights; a row of weights moves only when it has a gradient."""

    def __init__(self, model: LanguageModel):
        self.classes, self.net = model.classes, Attention(model.weights.copy(), model.follow, model.rows)
        self.rows = self.net.flat.reshape(-1, DIM)
        self.mean, self.square = np.zeros_like(self.rows), np.zeros_like(self.rows)
        self.steps, self.step = np.zeros((len(self.rows), 1), np.float32), 0

    def learn(self, windows: np.ndarray) -> None:
        logits, kept = self.net.forward(windows[:, :-1], keep=True)
        error, target = np.exp(logits), self.classes[windows[:, 1:, None]]
        np.put_along_axis(error, target, np.take_along_axis(error, target, 2) - 1, 2)
        at, g = self.net.gradient(kept, error / np.float32(error.shape[0] * WINDOW))
        self.step += 1
        self.steps[at] += 1
        self.mean[at] += 0.1 * (g - self.mean[at])
        self.square[at] += 0.001 * (g * g - self.square[at])
        mean, square = self.mean[at] / (1 - 0.9 ** self.steps[at]), self.square[at] / (1 - 0.999 ** self.steps[at])
        self.rows[at] -= RATE / (1 + self.step / 500) * mean / (np.sqrt(square) + 1e-8)


def _train(model: LanguageModel, turn: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trainer = Trainer(model)
        waiting: list[np.ndarray] = []
        for batch in batches:
            for text in batch["ids"]:
                ids = np.frombuffer(text, "<u2" if len(model.classes) <= 65_536 else "<u4").astype(np.int64)
                # A text shorter than a window is repeated until it fills one; the last ends with the text.
                ids = np.resize(ids, max(len(ids), WINDOW))
                row = np.concatenate([[len(model.classes)], ids])
                count = -(-len(ids) // WINDOW)
                first = (len(text) // 2 + turn) % ROUNDS
                starts = [min(n * WINDOW, len(ids) - WINDOW) for n in range(min(first, count - 1), count, ROUNDS)]
                waiting += [row[at : at + WINDOW + 1] for at in starts]
                while len(waiting) >= STEP:
                    trainer.learn(np.stack(waiting[:STEP]))
                    del waiting[:STEP]
        if waiting:
            trainer.learn(np.stack(waiting))
        moved = np.flatnonzero(trainer.steps)
        if len(moved):
            yield pd.DataFrame({"place": moved, "value": list(trainer.rows[moved]), "seen": trainer.steps[moved, 0].astype(float)})

    return run


def _encode_words(tokenizer: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(tokenizer)
        for batch in batches:
            texts = [w.decode("utf-8", "surrogatepass") for w in batch["word"]]
            ids = [e.ids for at in range(0, len(texts), 10_000) for e in words.tokenizer.encode_batch(texts[at : at + 10_000], add_special_tokens=False)]
            yield batch.assign(ids=[np.array(i, "<u4").tobytes() for i in ids])

    return run


def _count_pairs(before: np.ndarray, kinds: np.ndarray):
    """How often each kind of id follows each kind of id before, by way of the words. The last
    kind before stands for the beginning of a word."""
    wide = int(kinds.max()) + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, lengths = flat(batch["ids"], "<u4")
            led = np.roll(before[ids], 1)
            led[(np.cumsum(lengths) - lengths)[lengths > 0]] = before[-1]
            places, which = np.unique(led * wide + kinds[ids], return_inverse=True)
            counts = np.bincount(which, np.repeat(batch["count"].to_numpy(), lengths), len(places))
            yield pd.DataFrame({"place": places, "n": counts.astype(np.int64)})

    return run


def pair_counts(words: DataFrame, before: np.ndarray, kinds: np.ndarray, ends: int) -> np.ndarray:
    """Counts of kinds before x kinds, with ``ends`` end marks, each after a whole word. The
    kinds bound the rows that reach the driver, whatever the size of the corpus."""
    counts = np.zeros((int(before.max()) + 1, int(kinds.max()) + 1))
    found = words.where("count > 0").mapInPandas(_count_pairs(before, kinds), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts.ravel()[found["place"].to_numpy()] = found["n"].to_numpy()
    counts[before[-1], kinds[-1]] += ends
    return counts


def score_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Score every whole text of ``docs`` (columns doc_id and text; NULL counts as empty).

    The words of a text, A to Z in lower case, are followed by one end mark. Texts whose id
    falls in one of seven folds are held out: neither counts nor model learn from them, nor
    from rows without an id. Returns doc_id, held_out, n_tokens (words and end mark), n_known
    (those that occur in training texts), train_tokens, base_score (log10 probability by word
    counts, each word counted once more than it occurs) and score (that of the model).
    """
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    learn = F.col("doc_id").isNotNull() & ~held_out
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", learn.alias("learn"))
    texts, words = word_blocks(rows, split_words)
    known = words.groupBy("word").agg(F.sum("n").alias("count"))
    known = stored(known.mapInPandas(_encode_words(tokenizer), "word binary, count long, ids binary"), "words")
    ends = texts.where("learn").count()
    total, distinct = known.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    total, distinct = total + ends, distinct + (ends > 0)

    words_encoder = encoder(tokenizer)
    size = words_encoder.vocabulary + 1  # one more id ends a text
    opening = np.ones(size + 1, bool)  # the end mark and the mark before the first id open words, too
    for piece, i in words_encoder.tokenizer.get_vocab().items():
        opening[i] = piece.endswith("</w>")
    model = learn_counts(lambda before, kinds: pair_counts(known, before, kinds, ends), opening)
    kind = "<u2" if size <= 65_536 else "<u4"

    def join_block(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        words = words.sort_values("number")
        ids, lengths = flat(words["ids"], "<u4")
        starts, count = np.cumsum(lengths) - lengths, words["count"].to_numpy()
        odds = np.log10((count + 1) / (total + distinct + 1))
        end = np.log10((ends + 1) / (total + distinct + 1))
        out = []
        for text in texts["words"]:
            w = np.frombuffer(text, "<u4")
            own = np.append(ids[gather(starts[w], lengths[w])], size - 1).astype(kind)
            out.append((len(w) + 1, int((count[w] > 0).sum()) + (ends > 0), float(odds[w].sum() + end), own.tobytes()))
        found = pd.DataFrame(out, columns=["n_tokens", "n_known", "base_score", "ids"])
        return pd.concat([texts[["doc_id", "learn"]].reset_index(drop=True), found], axis=1)

    by_block = words.join(known, "word").select("block", "number", "count", "ids").groupBy("block")
    encoded = texts.groupBy("block").cogroup(by_block).applyInPandas(join_block, "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, ids binary")
    encoded = stored(encoded, "encoded")

    for turn in range(ROUNDS):
        trained = encoded.where("learn").select("ids").mapInPandas(_train(model, turn), "place int, value array<float>, seen double")
        means = [(F.sum(F.col("value")[i] * F.col("seen")) / F.sum("seen")).alias(f"w{i}") for i in range(DIM)]
        found = trained.groupBy("place").agg(*means).toArrow()  # at most one row per id and a few hundred
        model.weights.reshape(-1, DIM)[found["place"].to_numpy()] = np.stack([found[f"w{i}"].to_numpy() for i in range(DIM)], axis=1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = Attention(model.weights, model.follow, model.rows)
        for batch in batches:
            found = []
            for at in range(0, len(batch), 200):
                ids, lengths = flat(batch["ids"].iloc[at : at + 200], kind)
                found.append(text_log10(model, net, ids, lengths))
            yield batch.drop(columns="ids").assign(score=np.concatenate(found or [np.zeros(0)]))

    scored = encoded.select("doc_id", "n_tokens", "n_known", "base_score", "ids").mapInPandas(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
