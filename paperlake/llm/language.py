"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, labels every position
with a probability for each language, and averages these over the whole text. It
is written in numpy and trained on the driver by backpropagation through time,
from a bounded sample of labelled documents. Prediction runs in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.words import small_batches

UNDETERMINED = "und"
# Bytes read in one stretch; the network starts each stretch afresh.
SPAN = 64
# Stretches computed together.
BATCH = 1024


class ByteNetwork:
    """A gated recurrent layer in each direction and a softmax over both states at every position.

    The two directions are computed as one layer of twice the size: its first
    half reads the bytes forwards, the second half backwards, and a mask keeps
    the halves apart. Index 0, 1 and 2 of the weights stand for the update gate,
    the reset gate and the candidate state.
    """

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        both, half = 2 * hidden, np.repeat([0, 1], hidden)
        self.languages, self.hidden = languages, hidden
        self.masks = {
            "bytes": (half == np.array([[0], [1]])).astype(np.float32)[None, :, None],
            "states": (half == half[:, None]).astype(np.float32),
        }
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {
            "bytes": draw(3, 2, 256, both) * self.masks["bytes"],
            "states": draw(3, both, both) * self.masks["states"],
            "out": draw(both, len(languages)),
            "bias": np.zeros(len(languages), np.float32),
        }

    def states(self, spans: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (positions, spans, both directions), each aligned with the byte it has just read."""
        steps, h = spans.shape[1], self.hidden
        read = np.ascontiguousarray(spans.T, np.intp)
        from_bytes, from_states = self.weights["bytes"], self.weights["states"]
        state = np.zeros((len(spans), 2 * h), from_states.dtype)
        out = np.empty((steps, *state.shape), state.dtype)

        def term(part: int, t: int, held: np.ndarray) -> np.ndarray:
            x = held @ from_states[part]
            x += from_bytes[part, 0].take(read[t], 0, mode="clip")
            x += from_bytes[part, 1].take(read[steps - 1 - t], 0, mode="clip")
            return x

        def gate(part: int, t: int) -> np.ndarray:
            x = term(part, t, state)
            x *= 0.5
            np.tanh(x, out=x)
            x *= 0.5
            x += 0.5
            return x

        for t in range(steps):
            update, reset = gate(0, t), gate(1, t)
            fresh = term(2, t, reset * state)
            np.tanh(fresh, out=fresh)
            if keep is not None:
                keep.append((state, update, reset, fresh))
            step = fresh - state
            step *= update
            step += state
            state = step
            out[t, :, :h] = state[:, :h]
            out[steps - 1 - t, :, h:] = state[:, h:]
        return out

    def label(self, states: np.ndarray) -> np.ndarray:
        """Probability of every language at every position."""
        scores = states @ self.weights["out"]
        scores += self.weights["bias"]
        np.clip(scores, -40, 40, out=scores)
        np.exp(scores, out=scores)
        scores /= scores @ np.ones((len(self.languages), len(self.languages)), scores.dtype)
        return scores

    def gradients(self, spans: np.ndarray, languages: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
        steps, h = spans.shape[1], self.hidden
        kept: list[tuple[np.ndarray, ...]] = []
        states = self.states(spans, kept)
        error = self.label(states)
        error[:, np.arange(len(spans)), languages] -= 1
        error /= error.shape[0] * error.shape[1]
        grad = {k: np.zeros_like(v) for k, v in self.weights.items()}
        grad["out"] = np.einsum("tbh,tbl->hl", states, error)
        grad["bias"] = error.sum((0, 1))
        below = error @ self.weights["out"].T
        carry = np.zeros((len(spans), 2 * h), states.dtype)
        read = np.eye(256, dtype=states.dtype)[spans.T]
        changed = np.empty((3, *states.shape), states.dtype)
        for t in reversed(range(steps)):
            state, update, reset, fresh = kept[t]
            carry = carry + np.concatenate([below[t, :, :h], below[steps - 1 - t, :, h:]], 1)
            d_fresh = carry * update * (1 - fresh**2)
            d_held = d_fresh @ self.weights["states"][2].T
            changes = (carry * (fresh - state) * update * (1 - update), d_held * state * reset * (1 - reset), d_fresh)
            carry = carry * (1 - update) + d_held * reset
            for part, (change, held) in enumerate(zip(changes, (state, state, reset * state))):
                grad["states"][part] += held.T @ change
                changed[part, t] = change
                if part < 2:
                    carry += change @ self.weights["states"][part].T
        for side, seen in enumerate((read, read[::-1])):
            grad["bytes"][:, side] = np.tensordot(changed, seen, ((1, 2), (0, 1))).transpose(0, 2, 1)
        for name, mask in self.masks.items():
            grad[name] *= mask
        return grad

    def train(self, spans: np.ndarray, languages: np.ndarray, steps: int = 250, rate: float = 0.02, seed: int = 7) -> None:
        """Fit with Adam on random batches; the same input gives the same network."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(spans), 128)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(spans[pick], languages[pick]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                change = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - pace * change).astype(np.float32)

    def predict(self, texts: list[str]) -> np.ndarray:
        """Mean probability of every language over all bytes of each text; texts must not be empty."""
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        sizes = np.array([len(r) for r in raw])
        counts = -(-sizes // SPAN)
        spans = np.frombuffer(b"".join(r.ljust(n * SPAN) for r, n in zip(raw, counts.tolist())), np.uint8).reshape(-1, SPAN)
        first = np.concatenate([[0], np.cumsum(counts)[:-1]])
        real = np.full(len(spans), SPAN)
        real[first + counts - 1] = sizes - (counts - 1) * SPAN
        total = np.empty((len(spans), len(self.languages)))
        for at in range(0, len(spans), BATCH):
            part = slice(at, at + BATCH)
            chances = self.label(self.states(spans[part]))
            total[part] = chances.sum(0)
            short = np.flatnonzero(real[part] < SPAN)
            beyond = np.arange(SPAN)[:, None] >= real[part][short]
            total[at + short] -= (chances[:, short] * beyond[:, :, None]).sum(0)
        return np.add.reduceat(total, first) / sizes[:, None]


def train_network(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400, steps: int = 250
) -> ByteNetwork:
    """A network trained on at most ``per_language`` documents of every language.

    The sample is the documents whose texts have the smallest hashes, so it does
    not depend on how rows are stored. Of each text, up to four evenly spread
    stretches are taken. Rows without a language or a text with a letter are
    left out. Without any other row the network knows no language.
    """
    own = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    size = F.char_length("text")
    starts = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.floor(i * F.greatest(size - SPAN, F.lit(0)) / 3) + 1)
    rows = (
        labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("place", F.row_number().over(own))
        .where(F.col("place") <= per_language)
        .select("lang", "place", F.transform(F.array_distinct(starts), lambda s: F.substring("text", s, F.lit(SPAN))).alias("cuts"))
        .toPandas()
        .sort_values(["lang", "place"])
    )
    languages = sorted(set(rows["lang"]))
    network = ByteNetwork(languages)
    cuts = [(c.encode("utf-8", "surrogatepass")[:SPAN].ljust(SPAN), lang) for lang, cs in zip(rows["lang"], rows["cuts"]) for c in cs]
    if len(languages) > 1:
        spans = np.frombuffer(b"".join(c for c, _ in cuts), np.uint8).reshape(-1, SPAN)
        network.train(spans, np.array([languages.index(lang) for _, lang in cuts]), steps)
    return network


def _predict_rows(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network: ByteNetwork = shared.value
        for batch in small_batches(batches, 2 << 20):
            readable = np.array(batch.column(2).to_pylist(), bool) & bool(network.languages)
            texts = [t for t, ok in zip(batch.column(1).to_pylist(), readable) if ok]
            names = np.full(batch.num_rows, UNDETERMINED, object)
            scores = np.zeros(batch.num_rows)
            if texts:
                chances = network.predict(texts)
                names[readable] = np.array(network.languages, object)[chances.argmax(1)]
                scores[readable] = np.clip(chances.max(1), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return run


def predict_languages(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its mean probability, 0 to 1) of every row of ``docs``.

    Whole texts are read. A text that is null or has no letter gets ``und`` and
    the score 0. Other columns of ``docs`` are not read, repeated rows come back
    as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), letters.alias("readable")).mapInArrow(
        _predict_rows(shared), "doc_id long, lang_pred string, score double"
    )
