"""Personal data in texts: by exact patterns, and by a conditional random field.

The patterns find electronic mail addresses, IP addresses, card numbers that pass
their check digit, and international telephone numbers. People also write these
in other ways: without the country code, with brackets in place of signs, or mistyped.
A linear-chain conditional random field finds these by the shapes of words and
their neighbours. It is trained with numpy on the driver from a small labelled
table, and tasks decode their texts with the Viterbi algorithm. Check digits and ranges
hold for these finds too, so order numbers and the like don't pass for cards.

Words of letters alone are personal only beside others, so chains are the runs of
words that hold a digit or a sign, with one plain word on either side. All text is
scanned, and little of it has to be decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dossier.llm import wordhash
from dossier.llm.tables import corpus_table, python_on_executors

KINDS = ("email", "ip", "card", "phone")
LABELS = ["", *[f"{part}{kind}" for kind in KINDS for part in "BI"]]  # outside; first and further words of each kind
BUCKETS = 1 << 16
LONGEST = 1024  # words of a chain; longer ones are cut there
EXAMPLES = 4000  # labelled rows that are learnt from at most
EPOCHS = 60

# ------------------------------------------------------------ exact patterns

LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(rb"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
NUMBER = re.compile(rb"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(rb"[0-9]")


def digits_of(text: bytes) -> bytes:
    return b"".join(DIGIT.findall(text))


def passes_luhn(digits: bytes) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = digits[-2::-2].translate(bytes.maketrans(b"0123456789", b"0246813579"))
    return (sum(digits[-1::-2]) + sum(doubled) - 48 * len(digits)) % 10 == 0


def emails(text: bytes) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find(b"@")
    while at >= 0:
        name = text[last:at]
        begin = last + len(name.rstrip(LOCAL))
        host = DOMAIN.match(text, at + 1) if begin < at else None
        if host:
            yield begin, host.end()
        last = host.end() if host else at + 1
        at = text.find(b"@", last)


def possible(text: bytes, kind: str) -> bool:
    """Whether the digits of ``text`` can be of that kind, however they are written."""
    digits = digits_of(text)
    if kind == "ip":
        return all(int(part) <= 255 for part in re.findall(rb"[0-9]{1,9}", text)[:4])
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 7 <= len(digits) <= 15


def exact(text: bytes) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in bytes of what the patterns find, by start and then by the order of ``KINDS``."""
    found = [(s, e, "email") for s, e in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip(b"0")) <= 3 and int(part.lstrip(b"0") or b"0") <= 255 for part in m.groups()):
            found.append((*m.span(), "ip"))
    for m in NUMBER.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


# ------------------------------------------------------------ words and their features

SOLID = ~np.isin(np.arange(256), [32, *range(9, 14)])
SIGNS = np.isin(np.arange(256), [*range(48, 58), *b"@([+"])
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
FIGURE = np.isin(np.arange(256), [*range(48, 58)])
SHAPE = np.where(LETTER, ord("x"), np.where(FIGURE, ord("0"), np.arange(256))).astype(np.uint8)
FOLDED = wordhash.folded(wordhash.BYTE_VALUES)
BEFORE, AFTER = b"\"'<[{|,;:.!?*#=~_-", b"\"'>])}|,;:.!?*#$%&=~_-("
CLOSING = np.isin(np.arange(256), [*b"\"'|,;:.!?*#$&"])


@dataclass
class Words:
    """The words of a text buffer that may be personal data, in chains."""

    starts: np.ndarray
    ends: np.ndarray
    begins: np.ndarray  # of each chain: its first word
    rows: np.ndarray  # of each word: the weights of its features

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        starts, ends, firsts = wordhash.word_spans(data, offsets, SOLID)
        signed = np.logical_or.reduceat(SIGNS[data], starts) if len(starts) else np.zeros(0, bool)
        line = np.searchsorted(np.flatnonzero(data == 10), starts)
        fresh = np.ones(len(starts), bool)  # words that don't continue a line
        fresh[1:] = line[1:] != line[:-1]
        fresh[firsts[:-1][np.diff(firsts) > 0]] = True
        near = signed.copy()
        near[1:] |= signed[:-1] & ~fresh[1:]
        near[:-1] |= signed[1:] & ~fresh[1:]
        for _ in range(3):  # without punctuation at the end
            ends = ends - (CLOSING[data[ends - 1]] & (ends - starts > 1)) if len(ends) else ends
        at = np.flatnonzero(near)
        new = fresh[at] | (np.diff(at, prepend=-2) > 1)
        begins = np.flatnonzero(new)
        lengths = np.diff(begins, append=len(at))
        if (lengths > LONGEST).any():
            begins = np.concatenate([np.arange(b, b + n, LONGEST) for b, n in zip(begins, lengths)])
        return cls(starts[at], ends[at], begins, features(data, starts[at], ends[at], begins))


def features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each word: its shape, length in digits and letters, and those of its neighbours, as rows of weights."""
    lengths = ends - starts
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    text = data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)]
    figures = np.concatenate([[0], np.cumsum(FIGURE[text])])
    count = np.minimum(figures[bounds[1:]] - figures[bounds[:-1]], 24).astype(np.uint64)
    first = np.zeros(len(text), bool)
    first[bounds[:-1]] = True
    shape, own = SHAPE[text], []
    for runs in (LETTER, LETTER | FIGURE):  # with every digit, then with runs of digits as one
        kept = first | ~runs[text]
        kept[1:] |= shape[1:] != shape[:-1]
        ahead = np.concatenate([[0], np.cumsum(kept)])
        own.append(wordhash.span_hashes(shape[kept], ahead[bounds[:-1]], ahead[bounds[1:]], wordhash.BYTE_VALUES))
    own += [count, wordhash.span_hashes(text, bounds[:-1], bounds[1:], FOLDED)]
    columns, edge = list(own), np.zeros(len(starts), bool)
    edge[begins] = True
    for values in own[1:]:
        before, after = np.roll(values, 1), np.roll(values, -1)
        before[edge] = 1
        after[np.roll(edge, -1)] = 1
        columns += [before, after]
    columns.append(own[2] * np.uint64(25) + columns[7])  # digits of this word and the next
    return np.stack([(wordhash.mixed(c + np.uint64(k << 40)) % np.uint64(BUCKETS)).astype(np.int64) for k, c in enumerate(columns)], 1)


# ------------------------------------------------------------ the random field


def total(x: np.ndarray, axis: int) -> np.ndarray:
    """The logarithm of the sum of exponentials."""
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def allowed() -> np.ndarray:
    """Minus infinity, nearly, where a further word of a kind doesn't follow the same kind."""
    out = np.zeros((len(LABELS), len(LABELS)), np.float32)
    for i, label in enumerate(LABELS):
        if label.startswith("I"):
            out[[k for k, x in enumerate(LABELS) if x[1:] != label[1:]], i] = -1e4
    return out


@dataclass
class Field:
    """Weights of the features for each label, and of each label after another (the first row: at a chain's start)."""

    weights: np.ndarray
    steps: np.ndarray

    def labels(self, words: Words) -> np.ndarray:
        """The likeliest labels of all chains together, by the Viterbi algorithm."""
        scores = self.weights[words.rows].sum(1)
        lengths = np.diff(words.begins, append=len(scores))
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = words.begins[order], lengths[order]
        came = np.zeros(scores.shape, np.int8)
        best, out = np.zeros((len(begins), len(LABELS)), np.float32), np.zeros(len(scores), np.int64)
        alive = [int(np.searchsorted(-lengths, -t, "left")) for t in range(int(lengths.max(initial=0)))]
        for t, n in enumerate(alive):
            if not t:
                best += self.steps[0] + scores[begins]
                continue
            ways = best[:n, :, None] + self.steps
            came[begins[:n] + t] = ways.argmax(1)
            best[:n] = ways.max(1) + scores[begins[:n] + t]
        label = best.argmax(1)
        for t in range(len(alive) - 1, -1, -1):
            n = alive[t]
            out[begins[:n] + t] = label[:n]
            if t:
                label[:n] = came[begins[:n] + t, label[:n]]
        return out

    def spans(self, data: np.ndarray, words: Words) -> list[tuple[int, int, str]]:
        """``(start, end, kind)`` of what the labels mark, without punctuation around it."""
        found, labels = [], self.labels(words)
        edge = np.zeros(len(labels) + 1, bool)
        edge[words.begins] = edge[-1] = True
        for i in np.flatnonzero(labels % 2 == 1):
            j = i + 1
            while not edge[j] and labels[j] == labels[i] + 1:
                j += 1
            start, end = int(words.starts[i]), int(words.ends[j - 1])
            text = data[start:end].tobytes()
            start += len(text) - len(text.lstrip(BEFORE))
            end -= len(text) - len(text.rstrip(AFTER))
            if start < end and possible(data[start:end].tobytes(), LABELS[labels[i]][1:]):
                found.append((start, end, LABELS[labels[i]][1:]))
        return found


def trained(labelled: Iterable[tuple[str, str]], epochs: int = EPOCHS, rate: float = 0.3) -> Field:
    """A field learnt from texts and their ``spans`` (``kind:start:end``, comma-joined, in characters).

    At most ``EXAMPLES`` rows are used. Adagrad raises the likelihood of all chains at once.
    """
    rows = [(t, s) for t, s in labelled if t][:EXAMPLES]
    data, offsets = wordhash.buffer_of(pa.array([t for t, _ in rows], pa.string()))
    words = Words.of(data, offsets)
    wanted = np.zeros(len(words.starts), np.int64)
    for (text, spans), at in zip(rows, offsets):
        for kind, start, end in (s.split(":") for s in spans.split(",") if s):
            a, b = (int(at) + len(text[: int(x)].encode()) for x in (start, end))
            inside = np.flatnonzero((words.starts < b) & (words.ends > a))
            wanted[inside] = LABELS.index(f"I{kind}")
            wanted[inside[:1]] = LABELS.index(f"B{kind}")
    lengths = np.diff(words.begins, append=len(wanted))
    n, longest, size = len(lengths), int(lengths.max(initial=0)), len(LABELS)
    place = np.minimum(words.begins[:, None] + np.arange(longest), len(wanted) - 1)
    real = np.arange(longest) < lengths[:, None]
    barred = allowed()
    field = Field(np.zeros((BUCKETS, size), np.float32), barred.copy())
    true = np.eye(size, dtype=np.float32)[wanted]
    previous = np.where(np.isin(np.arange(len(wanted)), words.begins), 0, np.roll(wanted, 1))
    true_steps = np.zeros((size, size), np.float32)
    np.add.at(true_steps, (previous, wanted), 1)
    used, where = np.unique(words.rows, return_inverse=True)
    where = where.reshape(words.rows.shape)
    seen, seen_steps = np.full((len(used), size), 1e-3, np.float32), np.full((size, size), 1e-3, np.float32)
    for _ in range(epochs):
        scores = field.weights[words.rows].sum(1)[place]
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = field.steps[0] + scores[:, 0]
        for t in range(1, longest):
            step = total(ahead[:, t - 1, :, None] + field.steps, 1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = total(field.steps + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        whole = total(ahead[:, -1], 1)
        likely = np.exp(ahead + behind - whole[:, None, None])
        error = np.zeros((len(wanted), size), np.float32)
        error[place[real]] = likely[real]
        error -= true
        pairs = -true_steps
        pairs[0] += likely[:, 0].sum(0)
        for t in range(1, longest):
            on = real[:, t]
            both = ahead[on, t - 1, :, None] + field.steps + (scores[on, t] + behind[on, t])[:, None]
            pairs += np.exp(both - whole[on, None, None]).sum(0)
        change = np.zeros((len(used), size), np.float32)
        np.add.at(change, where, error[:, None] / n)
        change += 1e-5 * field.weights[used]
        seen += change**2
        field.weights[used] -= rate * change / np.sqrt(seen)
        pairs = np.where(barred < 0, 0, pairs / n)
        seen_steps += pairs**2
        field.steps -= rate * pairs / np.sqrt(seen_steps)
    return field


# ------------------------------------------------------------ the labelled table

# Notations: # is a digit, @@ a name, ~ a host name. All values made of them are made up.
NOTATIONS = {
    "email": ["@@[at]~.com", "@@ [at] ~.org", "@@(at)~.net", "@@ (at) ~.com", "@@@~", "@@.@@@~.com", "@@##@~.org", "@@ @ ~.com"],
    "phone": [
        "(###) ###-####", "###-###-####", "+# ### ### ####", "+# (###) ###-####", "+## ## #### ####", "+##-###-#######",
        "00## ### #######", "(0##) #### ####", "0### ######", "###.###.####",
    ],
    "card": ["#### #### #### ####", "####-####-####-####", "################", "#### ###### #####"],
    "ip": ["##.##.##.##", "1##.1##.#.##", "1##.##.1##.1##", "##.1##.##.#:####", "1##.#.#.#/##"],
    "": [
        "####", "##", "#", "#.#", "##.#%", "##:##", "####-##-##", "##.##.####", "##/##/####", "$##.##", "#,###.##", "##,###", "v#.#.#",
        "#.##.#", "####-####", "######", "########", "(####)", "[##]", "#(#)", "##th", "A##", "#x#", "###-#-##-######-#", "@####", "(@@)",
        "[@@]", "+#", "+##%", "##-##", "a#b##c#d###e#f##a#b##c", "##########", "####-##-##T##:##:##", "@@", "#e#", "1##", "#.#.#",
    ],
}
PLAIN = "the of and to call phone card mail from see on in by at le la de des el los der die und von tel page line total about".split()


def examples(each: int = 30, seed: int = 11) -> list[tuple[str, str]]:
    """The labelled table that comes with the library: every notation between plain words, ``each`` times."""
    draw, out = np.random.default_rng(seed), []

    def word() -> str:
        return "".join(draw.choice(list("aeiourstlnmdk"), draw.integers(2, 9)))

    def filled(notation: str) -> str:
        text = re.sub("@@", lambda _: word(), notation).replace("~", f"{word()}.{word()}")
        return re.sub("#", lambda _: str(draw.integers(10)), text)

    for kind, notations in NOTATIONS.items():
        for notation in notations:
            for k in range(each):
                value = filled(notation)
                if kind == "card":  # with the right check digit
                    value = next(v for v in (value[:-1] + str(d) for d in range(10)) if passes_luhn(digits_of(v.encode())))
                left, right = (" ".join(str(draw.choice(PLAIN)) if draw.random() < 0.5 else word() for _ in range(3)) for _ in "ab")
                left += str(draw.choice([" ", " ", ": ", " | ", ", "]))
                right = str(draw.choice([" ", " ", ". ", ", ", " | ", "!! "])) + right
                text = left + value + right if k % 5 else value
                start = len(left) if k % 5 else 0
                out.append((text, f"{kind}:{start}:{start + len(value)}" if kind else ""))
    return [out[i] for i in draw.permutation(len(out))]


# ------------------------------------------------------------ operators

FOUND = "array<struct<kind: string, start: int, end: int, exact: boolean>>"


def found_in(data: np.ndarray, offsets: np.ndarray, field: Field) -> Iterator[tuple[int, list[tuple[int, int, str, bool]]]]:
    """For each text with personal data: its index and the spans in characters, in order."""
    words = Words.of(data, offsets)
    if not len(words.starts):
        return
    texts = np.unique(np.searchsorted(offsets, words.starts, "right") - 1)
    guessed = field.spans(data, words)
    begins = np.array([s for s, _, _ in guessed], np.int64)
    for i in texts:
        a, b = int(offsets[i]), int(offsets[i + 1])
        text = data[a:b].tobytes()
        spans = [(s, e, kind, True) for s, e, kind in exact(text)]
        taken = sorted((s, e) for s, e, _, _ in spans)
        for start, end, kind in guessed[np.searchsorted(begins, a) : np.searchsorted(begins, b)]:
            if not any(s < end - a and start - a < e for s, e in taken):
                spans.append((start - a, end - a, kind, False))
        if spans:
            places = np.cumsum((data[a:b] & 0xC0) != 0x80)
            at = lambda k: int(places[k - 1]) if k else 0
            yield int(i), sorted(((at(s), at(e), k, x) for s, e, k, x in spans), key=lambda f: (f[0], KINDS.index(f[2])))


def personal_data(text: Column, spark: SparkSession, field: Field) -> Column:
    """What personal data each whole text holds, in order: ``kind``, ``start``, ``end`` (excluded) and ``exact``."""
    shared = python_on_executors(spark).broadcast(field)

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = wordhash.buffer_of(texts)
            out: list[list[dict]] = [[] for _ in range(len(texts))]
            for a, b in wordhash.byte_blocks(offsets):
                for i, spans in found_in(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], shared.value):
                    out[a + i] = [dict(zip(("kind", "start", "end", "exact"), (k, s, e, x))) for s, e, k, x in spans]
            kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])
            yield pa.array(out, pa.list_(kinds))

    return find(text)


def with_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with ``personal_data``: an array of ``kind``, ``start``, ``end`` and ``exact``, by start.

    ``start`` and ``end`` (excluded) count characters. ``exact`` marks what the
    patterns found; all of that is kept, and what the field finds elsewhere is
    added. NULL and empty texts have ``[]``. All rows and other columns stay; a
    column of that name is replaced.
    """
    return docs.withColumn("personal_data", personal_data(F.coalesce("text", F.lit("")), docs.sparkSession, field))


def without_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, such as ``[email]``.

    Pieces that overlap are replaced as one, by the kind of the first. NULL stays NULL; all other columns stay as they are.
    """

    @F.arrow_udf("string")
    def masked(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            if spans:
                parts, last = [], 0
                for s in spans:
                    if s["start"] >= last:
                        parts += [text[last : s["start"]], f"[{s['kind']}]"]
                    last = max(last, s["end"])
                text = "".join([*parts, text[last:]])
            out.append(text)
        return pa.array(out, pa.string())

    found = personal_data(F.coalesce("text", F.lit("")), docs.sparkSession, field)
    return docs.withColumn("text", masked("text", found))


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    docs = with_personal_data(corpus_table(spark, folder, "documents").select("doc_id", "text"), trained(examples()))
    listed = lambda found: F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    base = F.filter("personal_data", lambda f: f["exact"])
    kinds = F.transform(base, lambda f: f["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return docs.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
