"""Personal data in texts: rules for clear cases, a semi-Markov random field for the rest.

Only stretches of text with a digit or an ``@`` can hold personal data; they
are cut out and the rest of the text is skipped.  A stretch is split into
atoms (runs of letters and digits, or single signs).  Every run of at most
``MAX_ATOMS`` atoms may be an entity of any kind; features of the whole run
(its digits, checksum, groups, neighbours) give its score.  Dynamic programming
then picks the boundaries and kinds with the highest total.  What the rules
find is always kept, and only the text around it is searched, so a log full of
addresses takes no longer than its length asks for.

No table says where personal data is, so the model learns from made-up lines.
"""

import random
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from adkpi.llm.batches import add_columns, texts_of

KINDS = ("email", "ip", "card", "phone", "secret")
MAX_ATOMS = 16

_TRIGGER = re.compile("[0-9@]")
_STRETCH = re.compile(r"[^\s0-9@]*[0-9@]\S*(?:\s+(?:[().-]+(?!\S)|[^\s0-9@]*[0-9@]\S*))*")
_ATOM = re.compile(r"[^\W_]+|.", re.S)
_CUE = re.compile(r"(\w+)\W{0,6}$")
_PHONE_CUES = {"call", "phone", "tel", "telephone", "mobile", "cell", "fax", "whatsapp", "sms"}
_SECRET_CUES = {"token", "key", "secret", "password", "passwd", "pwd", "apikey", "auth"}


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


#: Patterns of clear cases, leftmost first and without overlap, and what a match must fulfil.
RULES: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.split("."))),
    "card": (re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 12 <= len(_digits(m)) <= 19 and passes_luhn(_digits(m))),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 9 <= len(_digits(m)) <= 15),
}


def stretches(text: str) -> Iterator[tuple[int, str]]:
    """Parts of a text that can hold personal data: words with a digit or ``@`` and signs between them."""
    done = 0
    while found := _TRIGGER.search(text, done):
        begin = found.start()
        while begin > done and not text[begin - 1].isspace():
            begin -= 1
        stretch = _STRETCH.match(text, begin)
        yield begin, stretch.group()
        done = stretch.end()


FEATURES = (
    "any", "one_at", "domain", "luhn", "digits_9_15", "digits_12_19", "digits_few", "quad", "plus", "only_digits_and_gaps",
    "groups_3", "has_letter", "long_mixed", "hex", "secret_cue", "cut_word", "odd_edge", "blank_in_word", "colon_or_slash",
    "goes_on", "sentence_end_inside", "area_code", "phone_cue", "years_or_date", "book_number", "decimal", "card_groups",
)


def span_features(text: str, start: int, end: int, cue: str) -> list[bool]:
    """Features of text[start:end] as a whole."""
    span = text[start:end]
    digits = _digits(span)
    letters = re.search(r"[^\W\d_]", span) is not None
    before, after = text[start - 1 : start], text[end : end + 1]
    name, at, host = span.partition("@")
    parts = span.split(".")
    mixed = len(span) >= 16 and letters and bool(digits) and span.isalnum()
    return [
        True,
        bool(at and name and host) and "@" not in host,
        bool(re.fullmatch(r"[\w-]+(\.[\w-]+)+", host)),
        12 <= len(digits) <= 19 and passes_luhn(digits),
        9 <= len(digits) <= 15,
        12 <= len(digits) <= 19,
        len(digits) < 7,
        len(parts) == 4 and all(p.isdecimal() and len(p) < 4 for p in parts),
        span[0] == "+",
        bool(digits) and not re.search(r"[^0-9 ().+-]", span),
        len(re.findall("[0-9]+", span)) >= 3,
        letters,
        mixed,
        mixed and re.fullmatch("[0-9a-fA-F]+", span) is not None,
        cue in _SECRET_CUES,
        (before.isalnum() and span[0].isalnum()) or (after.isalnum() and span[-1].isalnum()),
        not span[-1].isalnum() or not (span[0].isalnum() or span[0] in "+("),
        letters and " " in span,
        ":" in span or "/" in span,
        (before != "" and before in "._%+-(@") or (after[:1] in (".", "-", "_", "@") and text[end + 1 : end + 2].isalnum()),
        re.search(r"[.,!\"] ", span) is not None,
        re.match(r"(\+[0-9]+ ?)?\([0-9]{2,5}\)", span) is not None,
        cue in _PHONE_CUES,
        re.search(r"(?<![0-9])(19|20)[0-9]{2}(?![0-9])", span) is not None,
        len(digits) == 13 and digits[:3] in ("978", "979"),
        re.search(r"[0-9][.,][0-9]", span) is not None,
        re.fullmatch(r"[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}", span) is not None,
    ]


@dataclass
class Lattice:
    """All candidate entities of a stretch: atoms [start, end) and their features."""

    bounds: list[int]
    spans: list[tuple[int, int]]
    features: np.ndarray

    @classmethod
    def build(cls, text: str, cue: str = "", taken: Sequence[tuple[int, int]] = ()) -> "Lattice":
        """The lattice of a stretch; no candidate touches a range that is ``taken``."""
        held = bytearray(len(text))
        for a, b in taken:
            held[a:b] = b"\1" * (b - a)
        bounds = [m.start() for m in _ATOM.finditer(text)] + [len(text)]
        spans = []
        for i, a in enumerate(bounds[:-1]):
            if not held[a] and (text[a].isalnum() or text[a] in "+("):
                last = min(i + MAX_ATOMS, len(bounds) - 1)
                free = held.find(1, a, bounds[last])
                for j in range(i + 1, last + 1):
                    if 0 <= free < bounds[j]:
                        break
                    if text[bounds[j] - 1].isalnum() and bounds[j] - a >= 5:
                        spans.append((i, j))
        cues = {}
        for i in {i for i, _ in spans}:
            near = _CUE.search(text, max(0, bounds[i] - 24), bounds[i])
            cues[i] = near.group(1).lower() if near else cue
        rows = [span_features(text, bounds[i], bounds[j], cues[i]) for i, j in spans]
        return cls(bounds, spans, np.array(rows, float).reshape(len(spans), len(FEATURES)))

    def best(self, weights: np.ndarray) -> list[tuple[int, int, str]]:
        """The entities of the highest total score, as (start, end, kind)."""
        scores = self.features @ weights
        ending: dict[int, list] = {}
        for (i, j), row in zip(self.spans, scores):
            k = int(row.argmax())
            if row[k] > 0:
                ending.setdefault(j, []).append((row[k], i, k))
        total, choice = [0.0], [None]
        for j in range(1, len(self.bounds)):
            options = [(total[i] + s, i, k) for s, i, k in ending.get(j, ())]
            top = max(options, default=(0.0, 0, 0))
            total.append(max(total[-1], top[0]))
            choice.append(top[1:] if options and top[0] > total[j - 1] else None)
        found, j = [], len(self.bounds) - 1
        while j > 0:
            if choice[j]:
                i, k = choice[j]
                found.append((self.bounds[i], self.bounds[j], KINDS[k]))
                j = i
            else:
                j -= 1
        return found[::-1]

    def gradient(self, weights: np.ndarray, truth: dict[tuple[int, int], int]) -> np.ndarray:
        """Gradient of the log-likelihood of the true entities: their features less the expected ones."""
        scores = self.features @ weights
        n = len(self.bounds)
        forward, backward = np.zeros(n), np.zeros(n)
        for i in range(1, n):
            forward[i] = forward[i - 1]
            for s in (s for s, (_, j) in enumerate(self.spans) if j == i):
                forward[i] = np.logaddexp(forward[i], forward[self.spans[s][0]] + np.logaddexp.reduce(scores[s]))
        for i in range(n - 2, -1, -1):
            backward[i] = backward[i + 1]
            for s in (s for s, (a, _) in enumerate(self.spans) if a == i):
                backward[i] = np.logaddexp(backward[i], backward[self.spans[s][1]] + np.logaddexp.reduce(scores[s]))
        starts, ends = np.array(self.spans, int).reshape(-1, 2).T
        chance = np.exp(scores + (forward[starts] + backward[ends] - forward[-1])[:, None])
        for s, span in enumerate(self.spans):
            if span in truth:
                chance[s, truth[span]] -= 1
        return -self.features.T @ chance


def made_up_lines(lines: int, seed: int = 3) -> Iterator[tuple[str, list[tuple[int, int, str]]]]:
    """Invented stretches of text with the place and kind of each entity; all data in them is made up."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9)))

    def card() -> str:
        digits = number(15)
        digits += next(c for c in "0123456789" if passes_luhn(digits + c))
        return rng.choice(["", " ", "-", "."]).join(digits[i : i + 4] for i in range(0, 16, 4))

    entities = {
        "email": lambda: f"{word()}{rng.choice(['', '.', '_', '-'])}{rng.choice([word(), number(2)])}@{word()}{rng.choice(['', number(1)])}.{rng.choice(['com', 'example.org', 'co.uk'])}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: rng.choice(
            [f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}", f"({number(3)}) {number(3)}-{number(4)}", f"+{number(2)} {number(3)} {number(7)}"]
        ),
        "secret": lambda: f"{rng.randint(0, 9)}a" + "".join(rng.choice("0123456789abcdef") for _ in range(rng.randint(22, 46))),
    }
    year = lambda: f"{rng.choice([19, 20])}{number(2)}"
    several = lambda make, sign: sign.join(make() for _ in range(rng.randint(2, 6)))
    # Numbers that name nobody: dates, versions, amounts, tables, book and order numbers.
    others = (
        lambda: f"{year()}-{number(2)}-{number(2)}", lambda: f"{number(2)}.{number(1)}", lambda: f"v{number(1)}.{number(1)}.{number(2)}",
        lambda: f"{number(1)},{number(3)},{number(3)}", lambda: f"{number(2)}:{number(2)}:{number(2)}", lambda: f"{word()}{number(2)}",
        lambda: f"{number(4)}", lambda: f"@{word()}", lambda: f"1.{number(2)}.{number(1)}", lambda: f"{number(6)}",
        lambda: f"{year()}-{number(2)}-{number(2)} {number(2)}", lambda: several(year, " "), lambda: f"{year()}-{year()}",
        lambda: several(lambda: number(rng.randint(1, 5)), " "), lambda: several(lambda: f"{number(rng.randint(1, 4))}.{number(rng.randint(1, 8))}", " "),
        lambda: f"{number(1)}.{number(rng.randint(7, 17))}", lambda: f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}",
        lambda: number(rng.randint(7, 18)), lambda: f"{number(3)}-{number(7)}-{number(7)}", lambda: f"{number(2)}.{number(2)}.{year()}",
    )
    # A number may pass a card's checksum by chance; the rules take such ones, so they teach nothing here.
    plain = lambda: next(text for text in iter(lambda: rng.choice(others)(), None) if not passes_luhn(_digits(text) or "1") or len(_digits(text)) < 12)
    for _ in range(lines):
        text, truth = "", []
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice([*KINDS, None, None, None, None])
            if kind is None:
                text += plain()
            else:
                text += 'token="' if kind == "secret" and rng.random() < 0.7 else ""
                value = entities[kind]()
                truth.append((len(text), len(text) + len(value), kind))
                text += value
            text += rng.choice([" ", " ", ", ", ". ", '" ', "!! "])
        yield text.rstrip(), truth


def train_spans(lines: int = 500, passes: int = 6, rate: float = 0.5) -> np.ndarray:
    """Weights by feature and kind, fitted to made-up lines by gradient ascent with a rate per weight."""
    examples = []
    for text, truth in made_up_lines(lines):
        lattice = Lattice.build(text)
        place = {b: i for i, b in enumerate(lattice.bounds)}
        examples.append((lattice, {(place[a], place[b]): KINDS.index(k) for a, b, k in truth}))
    weights = np.zeros((len(FEATURES), len(KINDS)))
    squares = np.full_like(weights, 1e-2)
    for _ in range(passes):
        for lattice, truth in examples:
            gradient = lattice.gradient(weights, truth) - 1e-3 * weights
            squares += gradient**2
            weights += rate * gradient / np.sqrt(squares)
    return weights


class SpanFinder:
    """Finds the entities of a text as (start, end, kind, found by a rule), by start and kind."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.search = lru_cache(20_000)(self._search)

    def _search(self, stretch: str, cue: str) -> list[tuple[int, int, str, bool]]:
        ruled = [
            (*m.span(), kind, True)
            for kind, (pattern, holds) in RULES.items()
            for m in pattern.finditer(stretch)
            if holds(m.group())
        ]
        added = Lattice.build(stretch, cue, [r[:2] for r in ruled]).best(self.weights)
        return ruled + [(*a, False) for a in added]

    def find(self, text: str) -> list[tuple[int, int, str, bool]]:
        found = []
        for begin, stretch in stretches(text):
            near = _CUE.search(text, max(0, begin - 24), begin)
            cue = near.group(1).lower() if near else ""
            found += [(begin + a, begin + b, kind, ruled) for a, b, kind, ruled in self.search(stretch, cue)]
        return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


SPAN = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("by_rule", T.BooleanType()),
    ]
)
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("by_rule", pa.bool_())]))


def find_personal_data(df: DataFrame, weights: np.ndarray, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with ``personal_data``, the entities of each whole text in order.

    An entity has its place in code points (end exclusive), its kind, and
    whether a rule found it; entities of rules may overlap.  Null and empty
    texts have none.  An existing column of that name is replaced.
    """

    def prepare():
        finder = SpanFinder(weights)

        def compute(column: pa.Array) -> list[pa.Array]:
            names = _ARROW_SPANS.value_type.names
            rows = [[dict(zip(names, f)) for f in finder.find(t)] for t in texts_of(column)]
            return [pa.array(rows, _ARROW_SPANS)]

        return compute

    return add_columns(df, prepare, [T.StructField("personal_data", T.ArrayType(SPAN))], [text], keep)


def mask_personal_data(df: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``df`` with every entity in ``text`` replaced by its kind in brackets; null stays null.

    Entities that overlap become one mark, named after the first.
    """

    def prepare():
        finder = SpanFinder(weights)

        def mask(text: str | None) -> str | None:
            parts, done = [], 0
            for start, end, kind, _ in finder.find(text or ""):
                if start >= done:
                    parts += [text[done:start], f"[{kind}]"]
                done = max(done, end)
            return text if not parts else "".join(parts) + text[done:]

        return lambda column: [pa.array([mask(t) for t in column.to_pylist()], pa.string())]

    masked = add_columns(df, prepare, [T.StructField(text, T.StringType())], [text])
    return masked.select(df.columns)
