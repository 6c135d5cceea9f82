"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a bounded sample of
labelled text.  A new text is parsed against each automaton into the longest
pieces that occur in the sample; the language that needs the fewest pieces,
normalised by sample and text length, wins.

The automata of all languages form one transition table in which a dead end leads
to the state after the next piece's first letter, marked by its sign.  A task
parses all its texts in step: one table lookup moves every (text, language) pair
by one letter.  Texts are cut into rows of ``ROW`` letters for this; each row
starts a new piece, in every language alike, and all rows of a text count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.llm import tables

UNKNOWN = "und"
#: The fitted sample: excerpts of labelled texts, and letters in all, shared by the languages.
EXCERPT = 400
SAMPLE_LETTERS = 80_000
LETTERS_PER_LANGUAGE = 16_000
ALPHABET = 120
ROW = 512


def _automaton(text: list[int], size: int) -> np.ndarray:
    """Suffix automaton of ``text`` as a transition table; state 0 is the root, -1 a dead end."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p, last = last, new
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p < 0:
            continue
        q = moves[p][c]
        if length[q] == length[p] + 1:
            link[new] = q
            continue
        clone = len(moves)
        moves.append(dict(moves[q]))
        length.append(length[p] + 1)
        link.append(link[q])
        link[q] = link[new] = clone
        while p >= 0 and moves[p].get(c) == q:
            moves[p][c] = clone
            p = link[p]
    table = np.full((len(moves), size), -1, dtype=np.int32)
    for state, out in enumerate(moves):
        for c, to in out.items():
            table[state, c] = to
    return table


class Model:
    """Transition table over all languages; built from excerpts of labelled text."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        texts = {k: [x.lower() for x in samples[k]] for k in self.languages}
        common = Counter(c for v in texts.values() for x in v for c in x if c.isalpha())
        letters = sorted(sorted(common), key=lambda c: -common[c])[:ALPHABET]
        # Symbol 0 pads rows, 1 is any letter outside the alphabet, 2 what is no letter.
        self.symbols = {c: i + 3 for i, c in enumerate(letters)}
        self.width = len(letters) + 3
        parts, self.roots, self.weights, base = [], [], [], 0
        for name in self.languages:
            coded = [self._code(x) for x in texts[name]]
            table = _automaton([c for x in coded for c in (*x, 0)], self.width)
            table[:, :2] = -1
            root = np.where(table[0] >= 0, table[0], 0)
            # Stored as offsets into the flat table; a dead end holds the complement.
            moves = np.where(table >= 0, (table + base) * self.width, ~((root + base) * self.width)).astype(np.int32)
            moves[:, 0] = (np.arange(len(table)) + base) * self.width
            parts.append(moves)
            self.roots.append(base * self.width)
            self.weights.append(np.log2(2 + sum(map(len, coded))))
            base += len(table)
        if parts:
            self.moves = np.concatenate(parts).ravel()

    def _code(self, text: str) -> list[int]:
        return [self.symbols.get(c, 1 if c.isalpha() else 2) for c in text]

    def pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces each text needs in each language, and the letters parsed."""
        lowered = [t.lower() for t in texts]
        lengths = np.fromiter(map(len, lowered), dtype=np.int64, count=len(texts))
        joined = "".join(lowered)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        table = np.full(int(points.max(initial=0)) + 1, 2, dtype=np.uint8)
        for c in set(joined):
            table[ord(c)] = self.symbols.get(c, 1 if c.isalpha() else 2)
        rows = -(-lengths // ROW)
        owner = np.repeat(np.arange(len(texts)), rows)
        first = np.cumsum(rows) - rows
        grid = np.zeros((int(rows.sum()), ROW), dtype=np.uint8)
        offsets = np.cumsum(lengths) - lengths
        place = np.arange(len(points)) + np.repeat(first * ROW - offsets, lengths)
        grid.ravel()[place] = table[points]
        state = np.repeat(np.array(self.roots, dtype=np.int32)[:, None], len(grid), axis=1)
        counts = np.zeros(state.shape, dtype=np.int32)
        for column in np.ascontiguousarray(grid.T):
            state = self.moves[state + column]
            ended = state < 0
            counts += ended
            np.invert(state, out=state, where=ended)
        counts += 1
        sums = np.stack([np.bincount(owner, weights=c, minlength=len(texts)) for c in counts], axis=1)
        return sums, lengths


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn from a bounded sample of labelled rows.

    Rows without text or label are left out.  The rows of each language with
    the smallest text hashes are taken, as many as its share of
    ``SAMPLE_LETTERS`` holds, each with one excerpt.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("n"), "lang").limit(SAMPLE_LETTERS // EXCERPT).collect()}
    if not counts:
        return Model({})
    letters = min(LETTERS_PER_LANGUAGE, SAMPLE_LETTERS // len(counts))
    wanted = max(1, letters // EXCERPT)
    place = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    share: Column = F.lit(None).cast("double")
    for lang, n in counts.items():
        # Twice the wanted rows on average, so that hardly any language comes short.
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, (2.0 * wanted + 20) / n))).otherwise(share)
    start = (F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - EXCERPT)) + 1).cast("int")
    taken = (rows.where(place < share).select("lang", place.alias("place"), F.substr("text", start, F.lit(EXCERPT)).alias("x"))
             .orderBy("place", "lang", "x").limit(4 * (wanted + 10) * len(counts)).collect())
    samples: dict[str, list[str]] = {}
    for r in taken:
        if len(samples.setdefault(r.lang, [])) < wanted:
            samples[r.lang].append(r.x)
    return Model(samples)


def _predictor(model: Model, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        letter = regex.compile(r"\p{L}").search
        for part, texts in tables.pieces(batches, chars=1_000_000):
            best, score, reach = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if t and letter(t)] if model.languages else []
            if known:
                counts, lengths = model.pieces([texts[i] for i in known])
                cost = counts * np.array(model.weights)
                winner = cost.argmin(axis=1)
                ordered = np.sort(cost, axis=1)
                margin = 1 - ordered[:, 0] / ordered[:, 1] if cost.shape[1] > 1 else np.ones(len(known))
                score[known] = margin
                reach[known] = lengths / counts[np.arange(len(known)), winner]
                for i, w in zip(known, winner):
                    best[i] = model.languages[w]
            columns = [part.column(0), pa.array(best, pa.string()), pa.array(score), pa.array(reach), part.column(1)]
            names = ["id", "lang_pred", "score", "piece_length", "text"]
            yield pa.RecordBatch.from_arrays(columns[:4 + keep_text], names[:4 + keep_text])

    return run


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
             keep_text: bool = False) -> DataFrame:
    """One row per input row: id, ``lang_pred``, ``score`` and ``piece_length``.

    ``score`` is how much cheaper the winner is than the runner-up (0 to 1; 1
    if only one language is known) and ``piece_length`` the mean length of its
    pieces.  Ties go to the first language by name.  A text that is null or
    has no letter, or any text when nothing was learned, is ``und`` with
    score 0.  Only the text is read.
    """
    schema = tables.with_id(docs.schema[id_col].dataType,
                            "lang_pred string, score double, piece_length double" + ", text string" * keep_text)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _predictor(model, keep_text), schema).withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents, by checksum of their id, that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = tables.read(spark, folder, "documents")
    model = fit(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "piece_length")
