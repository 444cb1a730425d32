"""Toxicity scores of texts whose words may be disguised.

Writers hide words by look-alike characters ("st0p"), spacing ("s t o p", "st op") and
repetition ("sttop", "stooop"). Each disguised word is a lattice of the letters its
characters may stand for; the Viterbi path that a character language model of the whole
corpus finds likeliest restores it. A space may be a word break or nothing, and a doubled
letter one or two, wherever a telling word could come out: there the lattice has both, and
the frequencies of known words, and the letter model for all others, choose the path. The stems of
the restored words are then scored by a logistic regression on labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.ordering import settled
from wardline.session import ship_to_executors
from wardline.sources.tables import table_path

#: Labelled texts that the word stems are learnt from at most.
TRAINING_TEXTS = 10_000
#: A stem enters the regression if this share of the texts with it is toxic, counted as if DOUBT more had the usual share.
CANDIDATE_SHARE = 0.3
DOUBT = 6
STEMS = range(3, 8)

#: Letters that digits and signs stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l",
}
#: Log-probability that a sign which may stand for a letter stands for none.
DROPPED = -8.0
#: Log-probability that a space inside a word, or one letter of a pair, is there to disguise it.
DISGUISED = -2.0
#: Log-probability that a word is none of the known ones.
UNKNOWN = -3.0
#: A word is known if so many labelled texts have it.
KNOWN_TEXTS = 2

_SYMBOLS = 64
_PUNCTUATION = ".,;:!?\"'()[]{}<>|*_~-"
_DECORATION = rf"(?:([^\w\s])\1\1+|[{re.escape(_PUNCTUATION)}])+"
_EDGES = re.compile(f"^{_DECORATION}|{_DECORATION.replace('1', '2')}$")
_RUNS = re.compile(r"(.)\1*", re.DOTALL)
_REPEATED = re.compile(r"(.)\1\1")
_DOUBLED = re.compile(r"(.)\1")
_DOUBLES = re.compile(r"(.)\1+", re.DOTALL)
_TABLE_WORDS = 500_000
_SLICE_CHARS = 1_000_000
#: One letter for all that look alike, so that every disguise of a word has the word's own shape.
_SHAPES = str.maketrans({"l": "i"} | {sign: letters[0].replace("l", "i") for sign, letters in LOOKALIKES.items()})
_NO_LETTERS = re.compile(r"[\W\d_]+")


@cache
def _symbol(char: str) -> int:
    """Number of a letter for the language model: a-z have their own, other letters share 37, the rest is 0."""
    char = char.lower()[:1]
    if "a" <= char <= "z":
        return ord(char) - 96
    return 27 + ord(char) % 37 if char.isalpha() else 0


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbols = np.array([_symbol(chr(i)) for i in range(0x10000)], dtype=np.int32)
    counts = np.zeros(_SYMBOLS**3, dtype=np.int64)

    def add(texts: list[str]) -> None:
        codes = np.frombuffer("  ".join(["", *texts, ""]).encode("utf-32-le", "replace"), dtype=np.uint32)
        s = symbols[np.where(codes < 0x10000, codes, 32)]
        before = np.where(s[1:-1] == 0, 0, s[:-2])  # nothing before a word matters
        counts[:] += np.bincount(before * _SYMBOLS**2 + s[1:-1] * _SYMBOLS + s[2:], minlength=_SYMBOLS**3)

    for batch in batches:
        held, chars = [], 0
        for text in batch.column(0):
            held.append(text.as_py() or "")
            chars += len(held[-1])
            if chars > _SLICE_CHARS:
                add(held)
                held, chars = [], 0
        add(held)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])


def letter_model(documents: DataFrame) -> np.ndarray:
    """Log-probability of each letter after the two before it, over all texts: an array of 64 x 64 x 64."""
    grams = documents.select("text").mapInArrow(_count_letters, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.zeros(_SYMBOLS**3)
    for gram, n in grams.collect():  # 64**3 rows at most
        counts[gram] = n
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    single = counts.sum(axis=(0, 1)) + 1
    pairs = counts.sum(axis=0) + 5 * single / single.sum()
    pairs /= pairs.sum(axis=1, keepdims=True)
    smooth = counts + 5 * pairs
    return np.log(smooth / smooth.sum(axis=2, keepdims=True)).astype(np.float32)


class Restorer:
    """Restores disguised words under a letter model."""

    def __init__(self, model: np.ndarray):
        self.model = [[after.tolist() for after in pairs] for pairs in model]

    def _readings(self, char: str, times: int) -> list[tuple[str, float]]:
        """The letters that a repeated character may stand for, with their log-probability."""
        letters = char if char.isalpha() else LOOKALIKES.get(char, "")
        found = [(x * n, 0.0) for x in letters for n in ((1, 2) if times > 2 else (times,))]
        return found + [(x, DISGUISED) for x in letters if times == 2] + [("", DROPPED)] * (letters != char)

    def decode(self, word: str) -> tuple[float, str]:
        """The likeliest letters behind a lower-case word, after their log-probability."""
        if _plain(word):
            a = b = 0
            total = 0.0
            for c in [*map(_symbol, word), 0]:
                total += self.model[a][b][c]
                a, b = b, c
            return total, word
        paths = {(0, 0): (0.0, "")}
        for run in _RUNS.finditer(word):
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            for letters, cost in self._readings(run[1], len(run[0])):
                for (a, b), (score, text) in paths.items():
                    score += cost
                    for x in letters:
                        c = _symbol(x)
                        score += self.model[a][b][c]
                        a, b = b, c
                    if (a, b) not in ahead or score > ahead[a, b][0]:
                        ahead[a, b] = score, text + letters
            paths = ahead
        return max((score + self.model[a][b][0], text) for (a, b), (score, text) in paths.items())

    def cost(self, word: str, letters: str) -> float:
        """Log-probability that a word stands for these letters; minus infinity if it can't."""
        ends = {0: 0.0}
        for run in _RUNS.finditer(word):
            ahead: dict[int, float] = {}
            for part, cost in self._readings(run[1], len(run[0])):
                for at, score in ends.items():
                    if letters.startswith(part, at):
                        ahead[at + len(part)] = max(score + cost, ahead.get(at + len(part), -math.inf))
            ends = ahead
        return ends.get(len(letters), -math.inf)

    def restore(self, word: str) -> str:
        """The letters of a lower-case word; plain words keep theirs."""
        word = bare(word)
        return word if not word or word.isalpha() and not _REPEATED.search(word) else self.decode(word)[1]


def _plain(word: str) -> bool:
    """Whether a word can only stand for its own letters."""
    return word.isalpha() and not _DOUBLED.search(word)


def bare(word: str) -> str:
    """A word without decoration: punctuation, and three or more equal signs, at its ends."""
    return word if word.isalpha() else word.strip(_PUNCTUATION) if word.strip(_PUNCTUATION).isalpha() else _EDGES.sub("", word)


def shape(word: str) -> str:
    """What all disguises of a bare word have in common: its letters, look-alikes as one and repeated ones once."""
    word = word.replace("l", "i") if word.isalpha() else _NO_LETTERS.sub("", word.translate(_SHAPES))
    return _DOUBLES.sub(r"\1", word)


def stems(word: str) -> list[str]:
    """Beginnings of a word, and the whole word marked by a full stop."""
    return [word[:n] for n in STEMS if len(word) >= n] + [word + "."] * (len(word) > 1)


def _count_stems(model):
    """In how many toxic and clean texts each stem stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.value)
        for batch in batches:
            seen = Counter(), Counter()
            for text, toxic in zip(batch.column(0), batch.column(1)):
                own = {s for w in set((text.as_py() or "").lower().split()) for s in stems(restorer.restore(w))}
                seen[toxic.as_py()].update(own)
            for toxic, counts in enumerate(seen):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counts), pa.string()), pa.array([toxic] * len(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())],
                    ["stem", "toxic", "n"],
                )

    return run


def _find_stems(model, known):
    """Toxic or not, and the wanted stems found, of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _StemReader(Restorer(model.value), *known.value)
        for batch in batches:
            found = [sorted(reader.stems_in(text.as_py())) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.string()))], ["toxic", "stems"])

    return run


class _StemReader:
    """Finds wanted stems in texts; keeps a bounded table of the words it has seen.

    ``words`` has the log-frequency of every known word.
    """

    def __init__(self, restorer: Restorer, wanted, words: Mapping[str, float]):
        self.restorer, self.wanted, self.words = restorer, wanted, words
        self.table: dict[str, tuple[str, ...]] = {}
        self.forms: dict[str, str] = {}
        self.steps: dict[tuple[str, str], tuple[str, bool] | None] = {}
        self.complete = shapes = {shape(s.removesuffix(".")) for s in wanted}
        self.begun = {s[:n] for s in shapes for n in range(1, len(s) + 1)}
        self.shapes = {s for s in shapes if not any(s[:n] in shapes for n in range(1, len(s)))}  # the rest begin with these
        self.ways, self.ends = self._ways_on()
        self.alike: dict[str, list[str]] = {}
        for word in words:
            if self._tells(form := shape(word)):
                self.alike.setdefault(form, []).append(word)

    def _ways_on(self) -> tuple[dict[str, set[str]], dict[str, set[str]]]:
        """How a shape can go on after each beginning: first two letters (or the only one), and single letters that complete it."""
        ways: dict[str, set[str]] = {start: {start[-1]} for start in self.begun}
        ends: dict[str, set[str]] = {start: set() for start in self.begun}
        for form in self.begun:
            start, last = form[:-1], form[-1]
            if start:
                ways[start].update((last, start[-1] + last))
                if form in self.complete:
                    ends[start].add(last)
            if start[:-1]:
                ways[start[:-1]].add(form[-2:])
        return ways, ends

    def _found(self, word: str) -> tuple[str, ...]:
        return tuple(s for s in stems(word) if s in self.wanted)

    def _tells(self, form: str) -> bool:
        """Whether a word of this shape may begin with a wanted stem."""
        for n in range(1, len(form) + 1):
            if form[:n] not in self.begun:
                return False
            if form[:n] in self.shapes:
                return True
        return False

    def _read(self, word: str) -> tuple[float, str]:
        """The likeliest reading of a bare word after its log-probability: a known word, or letters of a new one."""
        if word in self.words:
            return self.words[word], word
        if _plain(word):
            return self.restorer.decode(word)[0] + UNKNOWN, word
        known = [(self.restorer.cost(word, k) + self.words[k], k) for k in self.alike.get(shape(word), ())]
        score, letters = self.restorer.decode(word)
        return max([*known, (score + UNKNOWN, letters)])

    def _look_up(self, word: str) -> tuple[str, ...]:
        plain = bare(word)
        self.forms[word] = form = shape(plain)
        if not self._tells(form):
            signs = not plain.isalpha() and shape("".join(filter(str.isalpha, plain)))  # signs may stand for nothing
            if not signs or not self._tells(signs):
                return ()
        return self._found(plain if plain in self.words or _plain(plain) else self._read(plain)[1])

    def _look_up_joined(self, parts: list[str]) -> tuple[str, ...]:
        """Stems of the likeliest words behind these parts, where each space may be a word break or nothing."""
        best: list[tuple[float, tuple[str, ...]]] = [(0.0, ())]
        for end in range(1, len(parts) + 1):
            ways = []
            for start in range(end):
                score, word = self._read("".join(parts[start:end]))
                ways.append((best[start][0] + score + DISGUISED * (end - start - 1), (*best[start][1], word)))
            best.append(max(ways))
        return tuple(s for word in best[-1][1] for s in self._found(word))

    def _joined(self, words: list[str]) -> set[str]:
        """Stems of words written with spaces inside."""
        found: set[str] = set()
        begun = self.begun
        forms = list(map(self.forms.__getitem__, words))
        if "" in forms:
            words, forms = list(compress(words, forms)), list(filter(None, forms))
        steps, ways, ends = self.steps, self.ways, self.ends
        openings = [
            i for i, (form, ahead) in enumerate(pairwise(forms))
            if form in begun and (ahead[:2] in ways[form] or ahead[0] in ends[form])
        ]
        for first in openings:
            form = forms[first]
            if len(form) == 1 and forms[first + 1] == form:
                continue  # of a letter set down again and again, the last one begins the word
            parts = [words[first]]
            for at in range(first + 1, len(forms)):
                word, ahead = words[at], forms[at]
                if ahead == form[-1]:
                    if parts[-2:] != [word, word]:  # three are as good as more
                        parts.append(word)
                    continue
                pair = form, ahead
                if pair not in steps:
                    steps[pair] = self._step(form, ahead)
                if not steps[pair]:
                    break
                form, tells = steps[pair]
                parts.append(word)
                if tells:
                    key = " ".join(parts)
                    if key not in self.table:
                        self.table[key] = self._look_up_joined([bare(p) for p in parts])
                    found.update(self.table[key])
                if form not in begun:
                    break
        return found

    def _step(self, form: str, ahead: str) -> tuple[str, bool] | None:
        """The shape of two parts as one, and whether the second completes a wanted one; None if no wanted word goes on like that."""
        both, tells = form + (ahead[1:] if ahead[0] == form[-1] else ahead), False
        for n in range(len(form) + 1, len(both) + 1):
            if both[:n] not in self.begun:
                return (both, True) if tells else None
            tells = tells or both[:n] in self.complete
        return both, tells

    def stems_in(self, text: str | None) -> set[str]:
        if len(self.forms) + len(self.table) + len(self.steps) > _TABLE_WORDS:
            self.table.clear()
            self.forms.clear()
            self.steps.clear()
        words = (text or "").lower().split()
        distinct = set(words)
        self.table.update([(w, found) for w in distinct.difference(self.forms) if (found := self._look_up(w))])
        return self._joined(words).union(*map(self.table.__getitem__, self.table.keys() & distinct))


def fit_weights(texts: list[tuple[int, list[str]]], steps: int = 200) -> tuple[dict[str, float], float]:
    """Weight of every stem and the intercept of a ridge-regularised logistic regression."""
    number = {s: i for i, s in enumerate(sorted({s for _, found in texts for s in found}))}
    toxic = np.array([t for t, _ in texts], dtype=float)
    rows = np.repeat(np.arange(len(texts)), [len(found) for _, found in texts])
    columns = np.array([number[s] for _, found in texts for s in found], dtype=np.int64)
    weights, sums = np.zeros(len(number) + 1), np.full(len(number) + 1, 1e-8)  # the last is the intercept
    share = (toxic.sum() + 0.5) / (len(texts) + 1)
    weights[-1] = np.log(share / (1 - share))
    for _ in range(steps):
        fitted = 1 / (1 + np.exp(-weights[-1] - np.bincount(rows, weights[columns], len(texts))))
        slope = np.append(np.bincount(columns, (fitted - toxic)[rows], len(number)) + weights[:-1], (fitted - toxic).sum())
        sums += slope**2
        weights -= 0.3 * slope / np.sqrt(sums)
    return dict(zip(number, weights.tolist())), float(weights[-1])


def learn(
    documents: DataFrame, labels: DataFrame, model, limit: int = TRAINING_TEXTS
) -> tuple[dict[str, float], float, dict[str, float]]:
    """Stem weights, intercept and log-frequencies of known words from the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is no label). At most ``limit``
    labelled texts are read, in the order of a hash of their ids, so what the driver fits
    is bounded.
    """
    spark = documents.sparkSession
    known = labels.where("toxic is not null").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("id"), "id").limit(limit)
    texts = settled(documents.join(F.broadcast(sample), documents.doc_id == F.col("id")).select("text", "toxic"))
    share = texts.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    toxic = F.sum(F.col("n") * F.col("toxic"))
    telling = (F.col("toxic") > 1) & (F.col("share") > CANDIDATE_SHARE)
    known = F.col("stem").endswith(".") & (F.col("n") >= KNOWN_TEXTS)
    counted = (
        texts.mapInArrow(_count_stems(model), "stem string, toxic int, n long")
        .groupBy("stem").agg(toxic.alias("toxic"), F.sum("n").alias("n"), ((toxic + share * DOUBT) / (F.sum("n") + DOUBT)).alias("share"))
        .select("stem", "n", telling.alias("telling"), known.alias("known")).where("telling or known").collect()
    )
    total = sum(r.n for r in counted if r.known)
    words = {r.stem[:-1]: math.log(r.n / total) for r in counted if r.known}
    wanted = spark.sparkContext.broadcast(({r.stem for r in counted if r.telling}, words))
    found = texts.mapInArrow(_find_stems(model, wanted), "toxic int, stems array<string>").collect()
    return *fit_weights([(r.toxic, r.stems) for r in found]), words


def _score(model, fitted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept, words = fitted.value
        reader = _StemReader(Restorer(model.value), weights, words)
        for batch in batches:
            found = [sorted(reader.stems_in(text.as_py())) for text in batch.column(1)]
            sums = np.array([intercept + sum(map(weights.__getitem__, f)) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-sums))), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "score", "stems"],
            )

    return run


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``stems``, the telling word stems found, of every row.

    The letter model covers all ``documents``; stem weights are learnt from those that
    ``labels`` names. Texts without a telling stem, empty and null ones among them, all
    have the same low score. Without labels every text scores a half at most.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    ship_to_executors(spark)
    documents = documents.select("doc_id", "text")
    model = spark.sparkContext.broadcast(letter_model(documents))  # 64**3 numbers
    fitted = spark.sparkContext.broadcast(learn(documents, labels, model))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(_score(model, fitted), f"doc_id {kind}, score double, stems array<string>")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for measuring: one in five, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that aren't held out."""
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out())
    scores = toxicity(spark.read.parquet(table_path(folder, "documents")), labels)
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "stems"
    )


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` that score under 0.5, with all their columns."""
    toxic = toxicity(documents, labels.where(~held_out())).where("score >= 0.5").select(F.col("doc_id").alias("_toxic_id"))
    return documents.join(toxic, documents.doc_id == F.col("_toxic_id"), "left_anti")
