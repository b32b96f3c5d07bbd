"""Personal data in texts: exact patterns, and a model for the spellings that they miss.

E-mail addresses, IP addresses, payment cards and phone numbers in their plain forms follow from
patterns and checksums. People also write them with "at" and "dot", without a country code or with
odd separators. A semi-Markov conditional random field scores whole candidate segments near digits
and such words, and chooses boundaries and kinds together.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.hashing import slices
from tillwise.llm.segment_crf import SegmentCrf

KINDS = ("email", "ip", "card", "phone")
LONGEST = 7
TRAINING_TEXTS = 200
TRAINING_CHARS = 2000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Plain forms, leftmost and without overlap within a kind, ordered by start and kind. Each kind is
    found in time proportional to the text, however long its runs of letters or digits are."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            found.append(("email", begin, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# What a disguised address or number cannot do without: digits, an at sign, or a word in its place.
_TRIGGER = re.compile(r"[0-9@]|[\[({](?:at|dot)[\])}]|(?<=\s)dot(?=\s)", re.I)
_TOKEN = re.compile(r"\S+")
_AT = re.compile(r"@|[\[({]\s*at\s*[\])}]|\sat\s", re.I)
_DOT = re.compile(r"[\[({]\s*(?:dot|\.)\s*[\])}]|\sdot\s", re.I)
_ADDRESS = re.compile(r"[\w.%+-]+ ?(?:@|[\[({] ?at ?[\])}]|(?<= )at(?= )) ?[\w-]+(?: ?(?:\.|[\[({] ?(?:dot|\.) ?[\])}]|(?<= )dot(?= )) ?[\w-]+)+", re.I)
_FOUR = re.compile(r"\d{1,3}(?:\s*(?:[\[({]\s*(?:\.|dot)\s*[\])}]|\.|\bdot\b)\s*\d{1,3}){3}", re.I)
_CUES = {"email": ("mail", "contact", "write"), "ip": ("ip", "host", "server"), "card": ("card", "visa", "credit", "mastercard"),
         "phone": ("phone", "tel", "call", "mobile", "fax", "ring")}
_STRIP = " \t\r\n.,;:!?\"'<>"


def _span_features(text: str, before: str, tokens: int) -> list[float]:
    """Features of a whole candidate segment; ``before`` is the word in front of it."""
    digits = _digits(text)
    n = len(digits)
    letters = sum(c.isalpha() for c in text)
    groups = re.findall(r"\d+", text)
    sizes = tuple(map(len, groups))
    cue = before.lower().strip(_STRIP + "()")
    address = bool(_ADDRESS.fullmatch(text)) if letters and (_AT.search(text) or "@" in text) else False
    numeric = letters == 0 and n > 0
    return [
        1.0, tokens / LONGEST, address, address and bool(_DOT.search(text)), numeric,
        numeric and n < 7, numeric and 7 <= n <= 8, numeric and 9 <= n <= 11, numeric and n == 12,
        numeric and 13 <= n <= 19, n > 19, numeric and 12 <= n <= 19 and luhn(digits), numeric and sizes == (4, 4, 4, 4),
        numeric and len(groups) == 1, numeric and sizes in ((3, 3, 4), (1, 3, 3, 4), (4, 3, 3), (4, 3, 4), (5, 6), (3, 4, 4)),
        numeric and text.startswith(("+", "00", "(")), numeric and text.startswith("0"),
        bool(_FOUR.fullmatch(text)) and all(int(g) <= 255 for g in groups),
        letters > 0 and not address, bool(re.search(r"[/:%$€£,#=]", text)),
        letters > 0, bool(re.match(r"(?:19|20)\d\d\D", text)),
        *(any(cue.startswith(c) for c in _CUES[k]) for k in KINDS),
        *(any(cue.startswith(c) for c in _CUES[k]) and numeric and n >= 7 for k in ("card", "phone")),
        text.count("(") != text.count(")"),
    ]


_FEATURES = len(_span_features("", "", 1))


def _trimmed(text: str, start: int, stop: int) -> tuple[int, int]:
    while start < stop and text[start] in _STRIP:
        start += 1
    while stop > start and text[stop - 1] in _STRIP:
        stop -= 1
    if text[start:start + 1] == "(" and ")" not in text[start:stop]:
        start += 1
    if text[stop - 1:stop] == ")" and "(" not in text[start:stop]:
        stop -= 1
    return start, stop


def _span_table(text: str, tokens: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros((len(tokens), LONGEST, _FEATURES))
    for i in range(len(tokens)):
        before = text[slice(*tokens[i - 1])] if i else ""
        for n in range(1, min(LONGEST, len(tokens) - i) + 1):
            start, stop = _trimmed(text, tokens[i][0], tokens[i + n - 1][1])
            out[i, n - 1] = _span_features(text[start:stop], before, n)
    return out


def _regions(text: str, covered: list[Span], reach: int = 60, longest: int = 400) -> Iterator[list[tuple[int, int]]]:
    """Tokens around triggers that no pattern span covers. Runs of triggers close together share a
    region; a run longer than ``longest`` characters continues in a further, overlapping region."""
    spans = sorted((a, b) for _, a, b in covered)
    k, low, high = 0, -1, -1

    def tokens(a: int, b: int) -> list[tuple[int, int]]:
        a, b = max(0, a - reach), min(len(text), b + reach)
        found = [m.span() for m in _TOKEN.finditer(text, a, b)]
        # Tokens cut by the region's edge are left out, as are those in pattern spans.
        found = [(x, y) for x, y in found if (x > a or a == 0 or text[a - 1].isspace()) and (y < b or b == len(text) or text[b].isspace())]
        return [(x, y) for x, y in found if not any(s < y and x < e for s, e in spans_near(a, b))]

    def spans_near(a: int, b: int) -> list[tuple[int, int]]:
        return [(s, e) for s, e in spans[max(0, k - 8):k + 8] if s < b and a < e]

    for m in _TRIGGER.finditer(text):
        at = m.start()
        while k < len(spans) and spans[k][1] <= at:
            k += 1
        if k < len(spans) and spans[k][0] <= at:
            continue
        if low >= 0 and (at - high > reach or at - low > longest):
            yield tokens(low, high)
            low = -1
        low, high = (at if low < 0 else low), at + 1
    if low >= 0:
        yield tokens(low, high)


def _draw_entity(draw: random.Random, words: list[str]) -> tuple[str, str]:
    """A made-up address or number in a spelling that the patterns miss, and its kind."""
    kind = draw.choice(KINDS)

    def d(n: int) -> str:
        return "".join(draw.choices("0123456789", k=n))

    if kind == "email":
        at = draw.choice([" at ", " (at) ", "(at)", "[at]", " [at] ", " @ ", "{at}"])
        dot = draw.choice([" dot ", "[dot]", "(dot)", " [dot] ", "[.]"]) if at.strip() == "at" or draw.random() < 0.7 else "."
        name = draw.choice(words) + draw.choice(["", d(2), "." + draw.choice(words)])
        return kind, f"{name}{at}{draw.choice(words)}{dot}{draw.choice(['com', 'org', 'net', 'de', 'example'])}"
    if kind == "ip":
        return kind, draw.choice(["[.]", "(.)", "[dot]", " dot "]).join(str(draw.randint(0, 255)) for _ in range(4))
    if kind == "card":
        digits = d(15)
        digits += next(x for x in "0123456789" if luhn(digits + x))
        return kind, draw.choice([".", "/", "_", "  ", " - "]).join(digits[i:i + 4] for i in range(0, 16, 4))
    return kind, draw.choice([f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"{d(3)}.{d(3)}.{d(4)}", f"00{d(2)} {d(3)} {d(4)} {d(2)}",
                              f"1-{d(3)}-{d(3)}-{d(4)}", f"0{d(3)} {d(3)} {d(4)}", f"0{d(4)} {d(6)}"])


def _draw_other(draw: random.Random) -> str:
    """A made-up number or phrase that is no personal data."""
    r = draw.randint
    return draw.choice([
        f"{r(1, 9999)}", f"{r(1900, 2099)}", f"{r(1, 28)}.{r(1, 12)}.{r(1990, 2030)}", f"{r(1990, 2030)}-{r(10, 12)}-{r(10, 28)}",
        f"{r(0, 23)}:{r(10, 59)}", f"{r(1, 999)},{r(100, 999)}.{r(10, 99)}", f"${r(1, 999)}", f"{r(1, 99)}%", f"v{r(1, 9)}.{r(0, 20)}.{r(0, 9)}",
        f"{r(10**6, 10**10)}", f"{r(10**11, 10**16)}", f"{r(0, 10**6):0{r(10, 18)}}", f"{r(0, 10**15):0{r(14, 18)}}", f"978-{r(0, 9)}-{r(100, 999)}-{r(10000, 99999)}-{r(0, 9)}", f"#{r(1, 10**6)}", "dot",
        f"{r(1, 99)} {r(1, 99)} {r(1, 99)} {r(1, 99)}", f"{r(1, 400)}-{r(401, 900)}", "the dot on", f"ISO-{r(1000, 9999)}", f"{r(1, 9)}.{r(1, 9)}.{r(1, 9)}",
        f"look at {r(1, 99)} dot", "@", f"@{r(1, 99)}", f"id{r(100, 10**7)}x{r(1, 99)}"])


def learn_segments(texts: list[str], examples: int = 900, seed: int = 2) -> SegmentCrf:
    """Fits the model on made-up entities and other numbers set among words of the given texts."""
    draw = random.Random(seed)
    words = sorted({w for t in texts for w in re.findall(r"[A-Za-z]{2,12}", t or "")}) or ["word", "text", "name"]
    sequences, entities = [], []
    for _ in range(examples):
        line, marks = [], []
        for _ in range(draw.randint(1, 2)):
            line += [(w, 0) for w in draw.choices(words, k=draw.randint(1, 4))]
            if draw.random() < 0.45:
                kind, value = _draw_entity(draw, words)
                if draw.random() < 0.25:
                    line.append((draw.choice(_CUES[kind]) + draw.choice(["", ":"]), 0))
                line.append((value, 1 + KINDS.index(kind)))
            else:
                line.append((_draw_other(draw), 0))
        line += [(w, 0) for w in draw.choices(words, k=draw.randint(0, 3))]
        text = ""
        for value, label in line:
            if label:
                marks.append((len(text), len(text) + len(value), label))
            text += value + draw.choice([" ", " ", " ", ". ", ", "])
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        place = [(next(i for i, t in enumerate(tokens) if t[1] > a), next(i for i, t in enumerate(tokens) if t[1] >= b) + 1, label)
                 for a, b, label in marks]
        if all(b - a <= LONGEST for a, b, _ in place):
            sequences.append(_span_table(text, tokens))
            entities.append(place)
    model = SegmentCrf(_FEATURES, len(KINDS) + 1, LONGEST)
    model.fit(sequences, entities)
    return model


def model_spans(text: str, known: list[Span], model: SegmentCrf) -> list[Span]:
    """Entities that the model finds outside the known spans."""
    found: set[Span] = set()
    for tokens in _regions(text, known):
        if tokens:
            for begin, end, label in model.best(_span_table(text, tokens)):
                start, stop = _trimmed(text, tokens[begin][0], tokens[end - 1][1])
                if not any(a < stop and start < b for _, a, b in known):
                    found.add((KINDS[label - 1], start, stop))
    kept: list[Span] = []
    for span in sorted(found, key=lambda s: (s[1], -s[2])):
        if not kept or span[1] >= kept[-1][2]:
            kept.append(span)
    return kept


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{stop}" for kind, start, stop in spans)


def _find(model: SegmentCrf):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, digests, every = [], [], []
            for text in batch.column("text").to_pylist():
                base = pattern_spans(text or "")
                kinds = [s[0] for s in base]
                counts.append([kinds.count(k) for k in KINDS])
                digests.append(hashlib.sha256(_written(base).encode()).hexdigest())
                every.append(_written(sorted(base + model_spans(text or "", base, model), key=lambda s: (s[1], KINDS.index(s[0])))))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                **{f"n_{k}": pa.array([c[i] for c in counts], pa.int64()) for i, k in enumerate(KINDS)},
                "base_sha256": pa.array(digests, pa.string()), "spans": pa.array(every, pa.string())})
    return run


def find_personal_data(documents: DataFrame, training_texts: int = TRAINING_TEXTS, seed: int = 2,
                       training_chars: int = TRAINING_CHARS) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers of every text.

    Takes ``doc_id`` and ``text`` (null counts as empty); other columns are ignored. Returns ``doc_id``,
    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` (plain forms), ``base_sha256`` (of the plain forms'
    list) and ``spans``: plain forms and those that the model adds, as kind:start:end in code points,
    by start. The model learns from made-up entities among words of the first ``training_chars``
    characters of about ``training_texts`` documents, drawn by a hash of the id; every document is
    searched, and to its end.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = documents.where(draw < min(1.0, training_texts / max(documents.count(), 1))).select("doc_id", F.substring("text", 1, training_chars).alias("text"))
    texts = [r["text"] for r in sample.orderBy("doc_id", "text").collect()]
    return documents.select("doc_id", "text").mapInArrow(
        _find(learn_segments(texts, seed=seed)),
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
