"""Secret scan: known credential shapes, plus strings too random to be language.

Three patterns find credentials by shape. Beyond these, every long run of key characters
is put through a battery of randomness tests against the null hypothesis "this is
ordinary text", in the smallest encoding (hex, base 32, letters and digits, base 64) that
holds it. Names, addresses and paths can join a key to other text, so the parts of a run
between its separators are tested as well as the whole. The tests are:

* chi-squared uniformity: text uses few of the alphabet's characters, keys use all alike;
* runs: text seldom changes between lower case, upper case and digits, keys keep changing;
* serial correlation: neighbouring characters of text lie close in the alphabet, those of
  keys do not.

How far ordinary text strays on each test depends on its length, and so do the p-values.
The three are combined with the Cauchy rule, which holds for dependent tests, and the
Benjamini-Hochberg step-up over a document's candidate strings keeps the expected share
of false finds at ``FALSE_SHARE`` whether a text holds one candidate or thousands.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.llm.common import struct_array

KINDS = ["assign", "access", "hex", "random"]
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24

#: Whole runs of key characters; an equals sign only belongs to one as padding at its end.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_=-]{20})[A-Za-z0-9+/_-]+(?:=+(?![A-Za-z0-9+/_-]))?")
#: Parts of a run: of a path, whose keys may have dashes; of a name, whose keys may have slashes; of both.
PARTS = [re.compile(r"[^/]+"), re.compile(r"[^_-]+"), re.compile(r"[^/_-]+")]
MIN_TESTED = 20
CAPITALISED = re.compile(r"[A-Z](?=[a-z])")
FALSE_SHARE = 1e-3

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ENCODINGS = {
    "decimal": DIGITS,
    "hex": DIGITS + "abcdef",
    "HEX": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "alphanumeric": UPPER + LOWER + DIGITS,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "url64": UPPER + LOWER + DIGITS + "-_",
}
#: Of ordinary text: the chance that two of its letters agree, that the next character is
#: of another kind, and the correlation of neighbours' places in a wide alphabet.
TEXT_AGREEMENT, TEXT_CHANGES, TEXT_CORRELATION = 0.065, 0.08, 0.35

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType())])


def encoding_of(string: str) -> str | None:
    """The first, and so smallest, encoding whose alphabet holds the string; padding does not count."""
    used = set(string.rstrip("="))
    return next((name for name, alphabet in ENCODINGS.items() if used and used <= set(alphabet)), None)


def _below(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def text_probability(string: str) -> float:
    """The p-value of "this is ordinary text": small when the string looks random.

    Strings in no single encoding, such as paths and dashed words with signs of both
    base-64 variants, plain numbers, strings too short without their padding, and alphabets
    written in order get 1.
    """
    encoding, string = encoding_of(string), string.rstrip("=")
    if encoding in (None, "decimal") or len(string) < MIN_TESTED:
        return 1.0
    alphabet = ENCODINGS[encoding]
    if "a" in alphabet and "A" in alphabet:
        # Joined words, each with a capital, are text like any other.
        string = CAPITALISED.sub(lambda m: m[0].lower(), string)
    places = np.array([alphabet.index(c) for c in string], float)
    n, k = len(string), len(alphabet)
    if 2 * (np.diff(places) == 1).sum() >= n:
        return 1.0
    # Chi-squared against uniform: random strings stay near k - 1, text grows with its length.
    chi2 = k / n * float(np.square(np.bincount(places.astype(int), minlength=k)).sum()) - n
    surplus = (n - 1) * (k * max(TEXT_AGREEMENT, 2 / k) - 1)
    uniform = _below((chi2 - (k - 1) - surplus) / math.sqrt(2 * (k - 1) + 4 * surplus))
    # Runs of one kind of character; a separator between words of one kind is no change.
    kinds = np.array([2 if c.isdigit() else 1 if c.islower() else 0 for c in string if c.isalnum()])
    changes = int((np.diff(kinds) != 0).sum())
    spread = math.sqrt((n - 1) * TEXT_CHANGES * (1 - TEXT_CHANGES))
    runs = _below(((n - 1) * TEXT_CHANGES - changes + 0.5) / spread)
    # Correlation of each character's place with the next one's, about the alphabet's middle.
    centred = places - (k - 1) / 2
    serial = float((centred[1:] * centred[:-1]).sum()) / ((n - 1) * (k * k - 1) / 12)
    related = _below((serial - TEXT_CORRELATION) * math.sqrt(n - 1))
    tangents = [math.tan((0.5 - min(max(p, 1e-12), 1 - 1e-12)) * math.pi) for p in (uniform, runs, related)]
    return 0.5 - math.atan(sum(tangents) / 3) / math.pi


def random_strings(candidates: list[tuple[int, int, float]], false_share: float = FALSE_SHARE) -> list[tuple[int, int]]:
    """Benjamini-Hochberg: of (start, end, p-value), those that are not text."""
    ranked = sorted(candidates, key=lambda c: c[2])
    found = max((i for i, c in enumerate(ranked, 1) if c[2] <= false_share * i / len(ranked)), default=0)
    return [c[:2] for c in ranked[:found]]


def tested_spans(text: str, start: int, end: int) -> set[tuple[int, int]]:
    """A run of key characters and those of its parts that are long enough to be tested."""
    parts = {m.span() for pattern in PARTS for m in pattern.finditer(text, start, end)}
    return {(s, e) for s, e in parts | {(start, end)} if e - s >= MIN_TESTED}


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping spans as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind, in code points with the end exclusive."""
    text = text or ""
    spans = []
    lowered = text.encode("utf-8", "surrogatepass").lower()
    if any(name in lowered for name in NAMES):
        spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    runs = [m.span() for m in CANDIDATE.finditer(text) if m.end() - m.start() >= MIN_TESTED]
    # Access keys and hex strings of the least length lie within such runs.
    for start, end in runs:
        for kind, pattern, least in (("access", ACCESS, MIN_ACCESS), ("hex", HEX, MIN_HEX)):
            spans += [(kind, *m.span()) for m in pattern.finditer(text, start, end) if m.end() - m.start() >= least]
    if runs:
        known = _united([(s, e) for _, s, e in spans])
        begins = [s for s, _ in known]
        tested = [(s, e, text_probability(text[s:e])) for run in runs for s, e in sorted(tested_spans(text, *run))]
        # Of the known spans that begin before a find ends, the last reaches farthest.
        new = [(s, e) for s, e in random_strings(tested) if not (i := bisect_left(begins, e)) or known[i - 1][1] <= s]
        spans += [("random", s, e) for s, e in _united(new)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


@F.arrow_udf(T.ArrayType(SPAN))
def secret_spans(texts: pa.Array) -> pa.Array:
    """The spans of each text as an array column; a missing or clean text has none."""
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in texts.to_pylist()],
                    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


@F.arrow_udf(T.StructType([*[T.StructField(f"n_{k}", T.LongType()) for k in KINDS[:3]],
                           T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]))
def secret_report(texts: pa.Array) -> pa.Array:
    """Per text: finds by shape, a hash of their places, and all spans as kind:start:end."""
    found = [find_secrets(t) for t in texts.to_pylist()]
    columns = [(f"n_{k}", pa.int64(), [sum(s[0] == k for s in spans) for spans in found]) for k in KINDS[:3]]
    shaped = [_joined([s for s in spans if s[0] != "random"]) for spans in found]
    return struct_array([*columns, ("base_sha256", pa.string(), [sha256(s.encode()).hexdigest() for s in shaped]),
                         ("spans", pa.string(), [_joined(spans) for spans in found])])


def redact_text(text: str, mark: str = "[secret]") -> str:
    """The text with every find replaced; overlapping finds become one mark."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


@F.arrow_udf(T.StringType())
def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else redact_text(t) for t in texts.to_pylist()], pa.string())


def scan_documents(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """Add ``_secrets`` (n_assign, n_access, n_hex, base_sha256, spans) to documents.

    A missing text has no secrets. Rows are judged one by one, so repeated rows, empty
    tables and further columns pass through; a column named ``_secrets`` is replaced.
    """
    return docs.withColumn("_secrets", secret_report.asNondeterministic()(F.col("text") if text is None else text))


def redact_documents(docs: DataFrame) -> DataFrame:
    """Documents with every secret in ``text`` replaced by a mark; missing texts stay missing."""
    return docs.withColumn("text", _redacted.asNondeterministic()(F.col("text")))
