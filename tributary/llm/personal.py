"""Personal data in texts: fixed patterns, and a random field for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers with a right check digit,
and international phone numbers.  A linear-chain random field over word shapes (see
:mod:`tributary.llm.crf`) adds spans written in other ways, such as phone numbers
without a country code.  It reads the words around digits and at signs only; no other
word can belong to these kinds.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.crf import Field, features, train
from tributary.llm.text import of_columns, prepare

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]

_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]+")
_EDGE = "\"'.,;:!?<>[]{}"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    begin, at = 0, text.find("@")
    while at >= 0:
        start = begin + len(text[begin:at].rstrip(_NAME))
        host = _DOMAIN.match(text, at + 1) if start < at else None
        begin = at + 1
        if host:
            begin = host.end()
            yield start, begin
        at = text.find("@", begin)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def _is_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` in code points, by kind and start."""
    out = [(0, *span) for span in _emails(text)]
    out += [(1, *m.span()) for m in _IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    out += [(2, *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def labelled_words(n: int = 800, seed: int = 5) -> list[tuple[list[str], list[int]]]:
    """A small labelled table: made-up word sequences, each word with 0 or its kind's number from 1."""
    rng = random.Random(seed)

    def digits(pattern: str) -> str:
        return "".join(rng.choice("0123456789") if c == "0" else rng.choice("abcdef0123456789") if c == "h" else c for c in pattern)

    def word() -> str:
        return "".join(rng.choices("abcdeilmnorstu", k=rng.randint(1, 9)))

    shown = {
        1: lambda: rng.choice([f"{word()}@{word()}.{word()}", f"{word()}.{word()}@{word()}.{word()}.{word()}", f"{word()}00@{word()}-{word()}.org"]),
        2: lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        3: lambda: rng.choice(["0000 0000 0000 0000", "0000-0000-0000-0000", "0000 000000 00000"]),
        4: lambda: rng.choice(["+0 (000) 000-0000", "(000) 000-0000", "000-000-0000", "+00 000 0000000", "(000)000-0000", "000.000.0000"]),
    }
    other = ["0", "00", "000", "0000", "0.0", "0.0.", "0.0.0", "00%", "0,000", "$00.00", "0000-00-00", "00.00.0000", "00:00", "00/00/0000",
             "hhhhhhhhhhhhhhhh", "AK0A00BC00", "key=hhhhhhhhhhhhhh", "000000", "00000000", "0000000000", "0000000000000000", "0000000000000",
             "0-00-000000-0", "000-0-00-000000-0", "@", "@name", "x0", "000-00", "0000 0000", "000 000 000", "00 00 00", "0 0 0 0"]
    rows = []
    for _ in range(n):
        words, labels = [], []
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice([0, 0, 1, 2, 3, 4])
            value = digits(shown[kind]() if kind else rng.choice(other)) + rng.choice(["", "", "", ".", ","])
            for part, label in ((word(), 0), *((p, kind) for p in value.split()), (word(), 0)):
                words.append(part)
                labels.append(label)
        rows.append((words, labels))
    return rows


def train_field() -> Field:
    """The random field, trained on :func:`labelled_words`."""
    return train(labelled_words(), len(KINDS) + 1)


def _chains(text: str) -> list[list[tuple[int, int]]]:
    """Spans of the words that hold a digit or an at sign, with a neighbour on each side."""
    out, done = [], -1
    for hint in _HINT.finditer(text):
        if hint.start() < done:
            continue
        start = max(text.rfind(c, 0, hint.start()) for c in " \n\t") + 1
        end = min((p for c in " \n\t" if (p := text.find(c, hint.end())) >= 0), default=len(text))
        if out and start - out[-1][-1][1] <= 1:
            out[-1].append((start, end))
        else:
            out.append([(start, end)])
        done = end
    return out


def _beside(text: str, chain: list[tuple[int, int]]) -> list[str]:
    before = text[max(0, chain[0][0] - 40):chain[0][0]].split()
    after = text[chain[-1][1]:chain[-1][1] + 40].split()
    return [before[-1] if before else "", *(text[s:e] for s, e in chain), after[0] if after else ""]


def field_spans(texts: list[str], field: Field) -> list[list[Span]]:
    """Spans that the random field finds in each text, without punctuation around them."""
    held = [(i, chain) for i, text in enumerate(texts) for chain in _chains(text)]
    out = [[] for _ in texts]
    labels = field.decode([features(_beside(texts[i], chain)) for i, chain in held]) if held else []
    for (i, chain), found in zip(held, labels):
        found, at = found[1:-1].tolist(), 0
        while at < len(chain):
            end = at + 1
            while end < len(chain) and found[end] == found[at]:
                end += 1
            if found[at]:
                start, stop = chain[at][0], chain[end - 1][1]
                part = texts[i][start:stop]
                start += len(part) - len(part.lstrip(_EDGE))
                stop -= len(part) - len(part.rstrip(_EDGE))
                if start < stop:
                    out[i].append((found[at] - 1, start, stop))
            at = end
    return out


def _plausible(text: str, span: Span) -> bool:
    """A span of the field must at least hold what its kind needs."""
    part = text[span[1]:span[2]]
    digits = sum(c in "0123456789" for c in part)
    if KINDS[span[0]] == "card":
        return bool(_CARD.fullmatch(part)) and _is_card(part)
    return ("@" in part.strip("@"), part.count(".") == 3 and digits >= 4, False, 9 <= digits <= 15)[span[0]]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def find_personal(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """Spans of personal data in every whole text.

    Reads ``doc_id`` and ``text``; returns one row per input row: ``doc_id``, the
    number of spans of each kind that the patterns find (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``base_sha256`` over them, and ``spans``: these and those
    of the random field that overlap none of them, as ``kind:start:end`` in code
    points, joined by commas.  A null text counts as empty.
    """
    field = field or train_field()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                texts, rows = [t or "" for t in part["text"].to_pylist()], []
                for doc_id, text, more in zip(part["doc_id"].to_pylist(), texts, field_spans(texts, field)):
                    base = pattern_spans(text) if _HINT.search(text) else []
                    taken = sorted((s, e) for _, s, e in base)
                    spans = base + [x for x in more if _plausible(text, x) and not any(s < x[2] and x[1] < e for s, e in taken)]
                    rows.append({"doc_id": doc_id, **{f"n_{k}": sum(b[0] == i for b in base) for i, k in enumerate(KINDS)},
                                 "base_sha256": hashlib.sha256(_written(base).encode()).hexdigest(), "spans": _written(sorted(spans))})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS),
                        ("base_sha256", pa.string()), ("spans", pa.string())])
    prepare(docs.sparkSession)
    docs = of_columns(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(run, "doc_id long, " + "".join(f"n_{k} long, " for k in KINDS) + "base_sha256 string, spans string")
