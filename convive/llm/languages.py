"""The language of each word and text, by a linear-chain conditional random field.

A word speaks for a language by its affixes and n-grams and by a lexicon of words
that many texts hold; neighbouring words speak for each other by learned
transitions.  Forward-backward gives every word its chance of each language, also
where a text switches from one to another.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convive.llm.tokens import slices

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Weights of n-grams, found by hash; the space around a word counts as a letter,
#: so n-grams at a word's ends are its affixes.
_BITS, _LONGEST = 16, 4
_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
#: Words a worker remembers.
_MOST_KNOWN = 1_000_000


@dataclass
class LanguageModel:
    langs: list[str]
    weights: np.ndarray  # n-gram x language
    lexicon: dict[str, int]
    word_weights: np.ndarray  # word of the lexicon x language
    moves: np.ndarray  # log chance of each language after each


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ``words`` as (numbers of words, rows of weights), in order."""
    text = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    space = text == 32
    word = np.cumsum(space) - 1
    of, rows = [], []
    for n in range(1, _LONGEST + 1):
        code, inner = np.zeros(len(text) - n + 1, np.uint64), np.zeros(len(text) - n + 1, bool)
        for k in range(n):
            at = slice(k, len(text) - n + 1 + k)
            code = (code + text[at]) * _STEP
            if 0 < k < n - 1 or n < 3:
                inner |= space[at] if n != 2 else space[:-1] & space[1:]
        whole = np.flatnonzero(~inner)
        of.append(word[whole])
        rows.append((code[whole] * _SPREAD) >> np.uint64(64 - _BITS))
    of, rows = np.concatenate(of), np.concatenate(rows).astype(np.int64)
    order = np.argsort(of, kind="stable")
    return of[order], rows[order]


def word_scores(model: LanguageModel, words: list[str]) -> np.ndarray:
    """How much each word speaks for each language."""
    words = [w.lower() for w in words]
    of, rows = word_grams(words)
    scores = np.add.reduceat(model.weights[rows], np.searchsorted(of, np.arange(len(words))), axis=0)
    known = [(i, model.lexicon[w]) for i, w in enumerate(words) if w in model.lexicon]
    if known:
        at, rows = np.array(known).T
        scores[at] += model.word_weights[rows]
    return scores


def messages(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of texts laid end to end, each row scaled to sum 1.

    ``first`` marks first words, which follow on nothing.  The row is cut into
    about as many segments as they have words.  All segments are passed at once,
    each as a matrix from what comes before it to what comes after, so that a long
    text takes no longer than many short ones.
    """
    n, m = scores.shape
    steps = math.isqrt(max(n - 1, 0)) + 1
    pieces = -(-n // steps)
    e = np.ones((pieces * steps, m))
    e[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    starts = np.ones(pieces * steps, bool)
    starts[:n] = first
    e, starts = e.reshape(pieces, steps, m), starts.reshape(pieces, steps)
    move, even = np.exp(moves), np.full(m, 1 / m)

    def forward(state: np.ndarray, s: int) -> np.ndarray:
        # Rows of `state` may carry scales of their own, so a start keeps the sum.
        new = state @ move
        at = starts[:, s]
        new[at] = state[at].sum(axis=-1, keepdims=True) * even
        return new * (e[:, s, None] if state.ndim == 3 else e[:, s])

    across = np.tile(np.eye(m), (pieces, 1, 1))
    for s in range(steps):
        across = forward(across, s)
        across /= across.sum(axis=(1, 2), keepdims=True)
    before, after = np.empty((pieces, m)), np.empty((pieces, m))
    state = even
    for k in range(pieces):
        before[k] = state
        state = state @ across[k]
        state /= state.sum()
    state = even
    for k in reversed(range(pieces)):
        after[k] = state
        state = across[k] @ state
        state /= state.sum()
    ahead, back = np.empty_like(e), np.empty_like(e)
    state = before
    for s in range(steps):
        state = forward(state, s)
        state /= state.sum(axis=1, keepdims=True)
        ahead[:, s] = state
    state = after
    for s in reversed(range(steps)):
        back[:, s] = state
        seen = state * e[:, s]
        state = seen @ move.T
        at = starts[:, s]
        state[at] = (seen[at] @ even)[:, None]
        state /= state.sum(axis=1, keepdims=True)
    return ahead.reshape(-1, m)[:n], back.reshape(-1, m)[:n]


def chances(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Each word's chance of each language, given its whole text."""
    ahead, back = messages(scores, first, moves)
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True)


def train(passages: list[tuple[str, list[str]]], seed: int = 42, rounds: int = 60, rate: float = 0.1,
          decay: float = 1e-4, least_texts: float = 0.02) -> LanguageModel:
    """Learns from passages (language, words).

    Passages are joined in drawn order, eight to a text, so that the field also
    learns where languages change.  The lexicon takes words that occur in a share
    ``least_texts`` of a language's passages.
    """
    langs = sorted({lang for lang, _ in passages})
    m, draws = len(langs), np.random.default_rng(seed)
    passages = [passages[i] for i in draws.permutation(len(passages))]
    passages = [(lang, [w.lower() for w in words]) for lang, words in passages]
    held, texts = Counter(), Counter(lang for lang, _ in passages)
    for lang, words in passages:
        held.update((lang, w) for w in set(words))
    lexicon = {w: i for i, w in enumerate(sorted({w for (lang, w), n in held.items()
                                                  if n >= max(3, least_texts * texts[lang])}))}
    words = [w for _, some in passages for w in some]
    truth = np.repeat([langs.index(lang) for lang, _ in passages], [len(some) for _, some in passages])
    first = np.zeros(len(words), bool)
    first[np.cumsum([0, *(len(some) for _, some in passages)])[:-1:8]] = True
    names = {w: i for i, w in enumerate(dict.fromkeys(words))}
    kind = np.array([names[w] for w in words])
    of, rows = word_grams(list(names))
    listed = np.array([(i, lexicon[w]) for w, i in names.items() if w in lexicon]).reshape(-1, 2)
    model = LanguageModel(langs, np.zeros((1 << _BITS, m)), lexicon, np.zeros((len(lexicon), m)), np.zeros((m, m)))
    parts = [model.weights, model.word_weights, model.moves]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    follows = np.flatnonzero(~first)
    seen = np.zeros((m, m))
    np.add.at(seen, (truth[follows - 1], truth[follows]), 1)
    begin = np.searchsorted(of, np.arange(len(names)))
    by_kind = lambda values: np.stack([np.bincount(kind, v, len(names)) for v in values.T], axis=1)
    for t in range(1, rounds + 1):
        by_word = np.add.reduceat(model.weights[rows], begin, axis=0)
        by_word[listed[:, 0]] += model.word_weights[listed[:, 1]]
        scores = by_word[kind]
        ahead, back = messages(scores, first, model.moves)
        found = ahead * back
        found /= found.sum(axis=1, keepdims=True)
        # Chance of each two languages in a row, up to the scale of each row.
        e = np.exp(scores - scores.max(axis=1, keepdims=True)) * back
        before = ahead[follows - 1]
        scale = np.einsum("na,ab,nb->n", before, np.exp(model.moves), e[follows])
        pairs = np.exp(model.moves) * ((before / scale[:, None]).T @ e[follows])
        found[np.arange(len(words)), truth] -= 1
        off = by_kind(found)
        slopes = [np.stack([np.bincount(rows, v, 1 << _BITS) for v in off[of].T], axis=1),
                  np.zeros_like(model.word_weights), pairs - seen]
        slopes[1][listed[:, 1]] = off[listed[:, 0]]
        for value, slope, mean, square in zip(parts, slopes, means, squares):
            slope = slope / len(words) + decay * value
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    model.weights, model.word_weights = (x.astype(np.float32) for x in parts[:2])
    return model


def learn_languages(docs: DataFrame, lang: str = "lang", most_texts: int = 6000, most_words: int = 50,
                    seed: int = 42) -> LanguageModel | None:
    """A model from the texts of ``docs`` (doc_id, text) whose language is known.

    It is fitted on ``most_texts`` passages at most, of up to ``most_words`` words
    from a drawn place of each text, shared evenly among the languages as far as they
    have texts.  Returns None if no text with a letter has a known language.
    """
    turn = Window.partitionBy("lang").orderBy("draw", "doc_id")
    known = docs.where(F.col(lang).isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "doc_id", F.col(lang).alias("lang"), F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    # Draws beyond twice the wanted texts of a language can't come first.  Dropping them
    # before rows meet by language leaves few rows of any, however large the table is.
    # Languages beyond the 1,000 largest are kept whole.
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(1000)
    few = F.col("draw") / 2.0 ** 64 + 0.5 <= (2 * most_texts + 100) / F.coalesce("count", F.lit(1))
    chosen = (known.join(F.broadcast(sizes), "lang", "left").where(few)
              .withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= most_texts)
              .orderBy("turn", "draw", "doc_id").limit(most_texts).select("doc_id").distinct())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, name, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = WORD.findall(text)
                draw = zlib.crc32(f"{seed}|{doc_id}".encode())
                n = 3 + draw % max(1, most_words - 2)
                at = draw // 64 % max(1, len(words) - n + 1)
                # Words beyond any real length would weigh like whole texts.
                out.append((name, [w[:64] for w in words[at:at + n]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in out], pa.string()), pa.array([x for _, x in out], pa.list_(pa.string()))],
                names=["lang", "words"])

    rows = (docs.where(F.col(lang).isNotNull() & F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", F.col(lang).alias("lang"), "text")
            .mapInArrow(cut, "lang string, words array<string>").orderBy("lang", "words").limit(most_texts).collect())
    passages = [(r["lang"], r["words"]) for r in rows if r["words"]]
    return train(passages, seed) if passages else None


class _Known:
    """A worker's scores of the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows, self.scores = model, {}, np.empty((0, len(model.langs)), np.float32)
        self.used = 0

    def of(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.rows))
        if self.used + len(new) > _MOST_KNOWN:
            self.rows, self.used, new = {}, 0, list(set(words))
        if new:
            need = self.used + len(new)
            if need > len(self.scores):
                self.scores = np.resize(self.scores, (max(need, 2 * len(self.scores)), self.scores.shape[1]))
            self.scores[self.used:need] = word_scores(self.model, new)
            self.rows.update(zip(new, range(self.used, need)))
            self.used = need
        return self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]


def _runs(text: str, best: np.ndarray, langs: list[str]) -> list[dict]:
    """Where ``text`` speaks which language: neighbouring words of one language together."""
    runs: list[dict] = []
    for found, k in zip(WORD.finditer(text), best):
        if runs and runs[-1]["lang"] == langs[k]:
            runs[-1]["end"] = found.end()
        else:
            runs.append({"start": found.start(), "end": found.end(), "lang": langs[k]})
    return runs


def label_languages(docs: DataFrame, model: LanguageModel | None, with_spans: bool = True) -> DataFrame:
    """doc_id, lang_pred and score of every whole text of ``docs`` (doc_id, text).

    ``lang_pred`` is the language that the text's words hold most of, and ``score``
    their mean chance of it; ties go to the first language by name.  ``spans``
    (start, end, lang), if asked for, tells where the text changes language.  A null
    text, one without a letter, and any text without a model get ``und`` and score 0.
    """
    types = [("doc_id", docs.schema["doc_id"].dataType.simpleString()), ("lang_pred", "string"), ("score", "double")]
    if with_spans:
        types.append(("spans", "array<struct<start:int,end:int,lang:string>>"))
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model and _Known(model)
        for batch in batches:
            found, texts = [], batch.column(1).to_pylist()
            for some in slices(texts, lambda t: len(t or ""), 1 << 22):
                words = [WORD.findall(t) if model and t and any(map(str.isalpha, t)) else [] for t in some]
                sizes = np.array([len(w) for w in words])
                there = np.flatnonzero(sizes)
                if len(there):
                    begin = np.cumsum(sizes[there]) - sizes[there]
                    first = np.zeros(sizes.sum(), bool)
                    first[begin] = True
                    chance = chances(known.of([w for some_words in words for w in some_words]), first, model.moves)
                    mean = np.add.reduceat(chance, begin, axis=0) / sizes[there, None]
                    best = chance.argmax(axis=1)
                rows = [(UNKNOWN, 0.0, [])] * len(some)
                for k, i in enumerate(there):
                    top = int(mean[k].argmax())
                    spans = (_runs(some[i], best[begin[k]:begin[k] + sizes[i]], model.langs) if with_spans else [])
                    rows[i] = (model.langs[top], min(1.0, float(mean[k, top])), spans)
                found += rows
            columns = [pa.array([r[0] for r in found], pa.string()), pa.array([r[1] for r in found], pa.float64())]
            if with_spans:
                columns.append(pa.array([r[2] for r in found], span))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[n for n, _ in types])

    return docs.select("doc_id", "text").mapInArrow(label, ", ".join(f"{n} {t}" for n, t in types))
