"""Toxic documents by a support vector machine over a subsequence string kernel.

Two strings are similar in the kernel when they share byte triples in order,
gaps allowed at a discount, so ``idiot``, ``id-iot``, ``i d i o t`` and
``idiotic`` lie close together.  Labels say only that a document is toxic,
not where.  Training therefore looks for the strings that set its sentences
apart from those of clean documents and learns to tell them from clean words.
The kernel is approximated from a few landmark strings (Nyström), which makes
the machine linear; a sentence is as toxic as its worst string, a document
as its worst sentence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import text_arrays as ta
from ticketflow.llm.labelled import crc_remainder, fit_sigmoid, labelled_sample, sigmoid
from ticketflow.llm.storage import map_batches, table

BINS = 1 << 15
GRAM_BINS = 1 << 20
DECAY = 0.6
#: Distances of a triple's second and third byte from its first, and from its second.
STEPS = [(a, b) for a in range(1, 5) for b in range(1, 5) if a + b <= 5]
LANDMARKS = 128
#: Most toxic strings, clean strings and clean strings near the border that the machine is trained on.
MOST_STRINGS = (4_000, 20_000, 10_000)
#: Log odds of a toxic document where nothing is known.
NOTHING_KNOWN = -2.0
#: A telling string is found in toxic documents at least this often; milder leanings follow language or topic.
PURITY = 0.8
_START, _END = 2, 3


def strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of each word, and of each run of three or more single letters as one string."""
    starts, ends, first = ta.word_spans(data, offsets)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    single = np.concatenate(([False], ends - starts == 1, [False]))
    joined = np.concatenate(([False], (row[1:] == row[:-1]), [False])) if len(row) else np.zeros(1, bool)
    begins = np.flatnonzero(single[1:-1] & ~(single[:-2] & joined[:-1]))
    stops = np.flatnonzero(single[1:-1] & ~(single[2:] & joined[1:]))
    long = stops - begins >= 2
    begins, stops = begins[long], stops[long]
    return (np.concatenate((row, row[begins])), np.concatenate((starts, starts[begins])),
            np.concatenate((ends, ends[stops])))


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strings' bytes one after another, each between two marks, and where each begins."""
    size = ends - starts + 2
    begin = np.concatenate(([0], np.cumsum(size)))
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - starts + 1, size)
    text = data[np.clip(at, 0, max(len(data) - 1, 0))] if len(data) else np.zeros(begin[-1], np.uint8)
    text[begin[:-1]], text[begin[1:] - 1] = _START, _END
    return text, begin


def _triples(text: np.ndarray, begin: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of steps: string numbers, bins of their triples, and the weight."""
    owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    end = begin[1:][owner]
    wide, at = text.astype(np.uint32), np.arange(len(text))
    for a, b in STEPS:
        i = at[at + a + b < end]
        code = (wide[i] * np.uint32(65599) + wide[i + a]) * np.uint32(65599) + wide[i + a + b]
        yield owner[i], (code * np.uint32(2654435761)) >> np.uint32(17), DECAY ** (a + b - 2)


def _dense(text: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Unit feature vectors of a few strings."""
    out = np.zeros((len(begin) - 1, BINS), np.float32)
    for owner, bins, weight in _triples(text, begin):
        np.add.at(out, (owner, bins), weight)
    return out / np.sqrt((out ** 2).sum(axis=1, keepdims=True) + 1e-9)


def _project(text: np.ndarray, begin: np.ndarray, table_: np.ndarray) -> np.ndarray:
    """Each string's product with the columns of ``table_``, over the string's length in the kernel's space."""
    n = len(begin) - 1
    if table_.shape[1] > 1:  # in blocks of dense rows
        size = np.diff(begin)
        return np.concatenate([_dense(text[begin[i]:begin[min(i + 100, n)]], begin[i:i + 101] - begin[i]) @ table_
                               for i in range(0, n, 100)]) if len(size) else np.zeros((0, table_.shape[1]))
    total, norm = np.zeros((n, table_.shape[1])), np.zeros(n)
    for owner, bins, weight in _triples(text, begin):
        for c in range(table_.shape[1]):
            total[:, c] += weight * np.bincount(owner, table_[bins, c], n)
        norm += weight ** 2 * np.bincount(owner, minlength=n)
    return total / np.sqrt(norm + 1e-9)[:, None]


@dataclass
class StringMachine:
    weights: np.ndarray  # by bin: the support vector machine's landmarks, summed up
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def worst(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The highest decision value among each text's strings; the bias alone for a text without any."""
        data = ta.LOWER[data]
        row, starts, ends = strings(data, offsets)
        out = np.full(len(offsets) - 1, self.bias - 1.0)
        if len(row):
            _, one, back = np.unique(ta.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            value = _project(*_joined(data, starts[one], ends[one]), self.weights[:, None])[:, 0] + self.bias
            np.maximum.at(out, row, value[back])
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.worst(data, offsets) + self.shift)


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """String numbers and bins of all runs of four bytes, marks included."""
    text, begin = _joined(data, starts, ends)
    owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    at = np.flatnonzero(np.arange(len(text)) + 3 < begin[1:][owner])
    code = sum(text[at + i].astype(np.uint64) << np.uint64(8 * i) for i in range(4))
    return owner[at], (ta.mix(code) % np.uint64(GRAM_BINS)).astype(np.int64)


def _evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log likelihood ratio that something marks toxic documents, whose overall share is given."""
    rate = (toxic + 1e-9) / (toxic + clean + 1e-9)
    ratio = toxic * np.log(rate / share + 1e-300) + clean * np.log((1 - rate + 1e-9) / (1 - share))
    return np.where(rate > max(share, PURITY), ratio, 0)


def _telling_strings(texts: pa.Array, label: np.ndarray) -> tuple[dict[bytes, int], list[bytes]]:
    """Strings that set toxic documents apart, by how often they do, and strings of clean ones."""
    seen, words, held, clean = np.zeros((2, GRAM_BINS), np.int64), np.zeros((2, GRAM_BINS), np.int64), [], set()
    for a, _, data, offsets in ta.slices(texts):
        data = ta.LOWER[data]
        row, starts, ends = strings(data, offsets)
        key = ta.span_hashes(data, starts, ends)
        _, one = np.unique(key ^ ta.mix(row.astype(np.uint64)), return_index=True)
        row, starts, ends, key = row[one], starts[one], ends[one], (key[one] % np.uint64(GRAM_BINS)).astype(np.int64)
        owner, gram = _grams(data, starts, ends)
        pairs = np.unique(row[owner] * GRAM_BINS + gram)
        toxic = label[a + pairs // GRAM_BINS] == 1
        seen[1] += np.bincount(pairs[toxic] % GRAM_BINS, minlength=GRAM_BINS)
        seen[0] += np.bincount(pairs[~toxic] % GRAM_BINS, minlength=GRAM_BINS)
        bad = label[a + row] == 1
        words[1] += np.bincount(key[bad], minlength=GRAM_BINS)
        words[0] += np.bincount(key[~bad], minlength=GRAM_BINS)
        order = np.argsort(row, kind="stable")
        place = np.searchsorted(row[order], np.arange(len(offsets)))
        for r in np.unique(row[bad]):
            mine = order[place[r]:place[r + 1]]
            held.append((data, starts[mine], ends[mine], key[mine]))
        for i in np.flatnonzero(~bad)[:: max(1, (~bad).sum() // 400)]:
            clean.add(data[starts[i]:ends[i]].tobytes())
    n = np.maximum(np.bincount(label, minlength=2), 1)
    share = n[1] / n.sum()
    found: dict[bytes, int] = {}
    # Words that tell by themselves; of each document the most telling ones.
    evidence, least = _evidence(words[1], words[0], share), np.log((words.sum(axis=0) > 0).sum() + 1)
    open_docs = []
    for data, starts, ends, key in held:
        most = evidence[key].max(initial=0)
        if most < least:
            open_docs.append((data, starts, ends))
            continue
        for i in np.flatnonzero(evidence[key] >= most / 2):
            word = data[starts[i]:ends[i]].tobytes()
            found[word] = found.get(word, 0) + 1
    # Stems that tell in many words, for the other documents: the most telling one first, then the best for the rest.
    docs = [_grams(data, starts, ends) for data, starts, ends in open_docs]
    docs = [(np.unique(gram), owner, gram) for owner, gram in docs]
    least, left = 0.65 * np.log((seen.sum(axis=0) > 0).sum() + 1), np.zeros(GRAM_BINS, np.int64)
    for grams, _, _ in docs:
        left[grams] += 1
    todo = set(range(len(docs)))
    while todo:
        some = np.flatnonzero(left * -np.log(share) >= least)  # the others cannot reach it
        value = _evidence(left[some], seen[0][some], share)
        if not len(some) or value.max() < least:
            break
        best = some[np.argmax(value)]
        hit = [i for i in todo if best in docs[i][0][np.searchsorted(docs[i][0], best):][:1]]
        for i in hit:
            data, starts, ends = open_docs[i]
            for s in np.unique(docs[i][1][docs[i][2] == best]):
                word = data[starts[s]:ends[s]].tobytes()
                found[word] = found.get(word, 0) + 1
            left[docs[i][0]] -= 1
        todo.difference_update(hit)
    found = {w: n for w, n in sorted(found.items(), key=lambda x: (-x[1], x[0])) if n > 1}
    return found, sorted(clean - set(found))


def _spans(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = np.array([len(w) for w in words])
    return np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size, np.cumsum(size)


def _mistaken(model: StringMachine, texts: pa.Array, label: np.ndarray) -> set[bytes]:
    """Strings of clean documents on the wrong side of the margin."""
    out = set()
    for a, _, data, offsets in ta.slices(texts):
        data = ta.LOWER[data]
        row, starts, ends = strings(data, offsets)
        mine = label[a + row] == 0
        starts, ends = starts[mine], ends[mine]
        if len(starts):
            _, one = np.unique(ta.span_hashes(data, starts, ends), return_index=True)
            value = _project(*_joined(data, starts[one], ends[one]), model.weights[:, None])[:, 0] + model.bias
            out.update(data[starts[i]:ends[i]].tobytes() for i in one[value > -0.7])
    return out


def _spread(words: list[bytes], n: int) -> list[bytes]:
    """Half of ``n`` words from the front, the others evenly from the rest."""
    rest = words[n // 2:]
    return words[:n // 2] + rest[:: max(1, -(-len(rest) // (n - n // 2)))]


def _separate(toxic: dict[bytes, int], clean: list[bytes], hard: list[bytes]) -> StringMachine:
    """A support vector machine between toxic strings and the others, over landmark similarities."""
    marks = _spread(list(toxic), LANDMARKS) + _spread(hard, LANDMARKS // 2) + clean[:: -(-len(clean) // (LANDMARKS // 2))]
    clean = clean + hard
    z = _dense(*_joined(*_spans(marks)))
    value, vector = np.linalg.eigh((z @ z.T).astype(float))
    keep = value > 1e-6 * value.max()
    root = vector[:, keep] / np.sqrt(value[keep])
    x = _project(*_joined(*_spans([*toxic, *clean])), z.T) @ root
    y = np.concatenate((np.ones(len(toxic)), -np.ones(len(clean))))
    x = np.column_stack((x, np.ones(len(x))))
    often = np.array(list(toxic.values()), float)
    cost = np.concatenate((often / often.sum(), np.full(len(clean), 1 / len(clean)))) * 10_000
    w, ridge = np.zeros(x.shape[1]), np.append(np.ones(x.shape[1] - 1), 1e-6)
    for _ in range(50):  # squared hinge loss: each step solves for the strings inside the margin
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + np.diag(ridge), a.T @ y[inside])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return StringMachine(z.T.astype(float) @ (root @ w[:-1]), float(w[-1]))


def fit_machine(texts: pa.Array, label: np.ndarray, weight: tuple[float, float] = (1.0, 1.0),
                most_strings: tuple[int, int, int] = MOST_STRINGS) -> StringMachine:
    """Trains on whole texts with labels 0 and 1.

    ``weight``: what a document of each class counts for.  ``most_strings``
    bounds the training: the toxic strings that tell most are taken, and
    clean ones evenly from all.
    """
    toxic, clean = _telling_strings(texts, label)
    if not toxic or not clean:
        return StringMachine(np.zeros(BINS), 0.0, 0.0, float(np.log((weight[1] * label.sum() + 1) / (weight[0] * (1 - label).sum() + 1))))
    toxic, clean = dict(list(toxic.items())[:most_strings[0]]), clean[:: max(1, -(-len(clean) // most_strings[1]))]
    model = _separate(toxic, clean, [])
    for _ in range(2):  # clean words that look toxic so far teach most
        hard = sorted(_mistaken(model, texts, label) - set(toxic))
        model = _separate(toxic, clean, hard[:: max(1, -(-len(hard) // most_strings[2]))])
    worst = np.concatenate([model.worst(data, offsets) for _, _, data, offsets in ta.slices(texts)])
    model.slope, model.shift = fit_sigmoid(worst, label, np.where(label == 1, weight[1], weight[0]))
    return model


def _fitter(counts: tuple[int, int], most_strings: tuple[int, int, int]) -> Callable:
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(list(batches)).combine_chunks()
        label = sample.column("label").to_numpy().astype(np.int64)
        n = np.maximum(np.bincount(label, minlength=2), 1)
        text = pa.concat_arrays([c.cast(pa.large_string()) for c in sample.column("text").chunks])
        model = fit_machine(text, label, (counts[0] / n[0], counts[1] / n[1]), most_strings)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tolist()]), *[pa.array([float(x)]) for x in (
            model.bias, model.slope, model.shift)]], ["weights", "bias", "slope", "shift"])

    return fit


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = 3000, most_clean: int = 6000,
          most_strings: tuple[int, int, int] = MOST_STRINGS) -> StringMachine:
    """Fits on a bounded sample of the documents in ``labels (doc_id, label)``, in one task on an executor.

    At most ``most_toxic`` and ``most_clean`` documents of each class are
    read, and ``most_strings`` bounds what is learned from (see
    `fit_machine`).  Without labelled documents no text counts as toxic.
    """
    counts = dict(labels.where("doc_id is not null and label in (0, 1)").distinct().groupBy("label").count().collect())
    sample = labelled_sample(docs, labels, (most_clean, most_toxic)).select("text", F.col("label").cast("int").alias("label"))
    sample = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    found = map_batches(sample, _fitter((counts.get(0, 0), counts.get(1, 0)), most_strings),
                        "weights array<double>, bias double, slope double, shift double").first() if counts else None
    if found is None:
        return StringMachine(np.zeros(BINS), 0.0, 0.0, NOTHING_KNOWN)
    return StringMachine(np.array(found["weights"]), found["bias"], found["slope"], found["shift"])


def _scorer(model: StringMachine) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.names[0]
            text = batch.column("text") if column != "row" else batch.column("row").field("text")
            for a, b, data, offsets in ta.slices(text):
                yield pa.RecordBatch.from_arrays([batch.column(column)[a:b], pa.array(model.score(data, offsets))],
                                                 names=[column, "score"])

    return score


def score_toxicity(docs: DataFrame, model: StringMachine) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs (doc_id, text)``; null and empty texts get the lowest score."""
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return map_batches(texts, _scorer(model), "doc_id long, score double")


def drop_toxic_documents(docs: DataFrame, model: StringMachine, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs (text, ...)`` that score below ``threshold``, with all their columns."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    scored = map_batches(rows, _scorer(model), f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return scored.where(F.col("score") < threshold).select("row.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic; a fifth of the ids is held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = train(docs, labels.where(crc_remainder("doc_id", 5) != 0))
    return (score_toxicity(docs, model)
            .select("doc_id", (crc_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
