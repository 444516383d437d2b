"""Secrets in text, found by one automaton for all rules.

The rules' regular expressions are compiled together, by subset construction and
minimisation, into one transition array over classes of bytes.  A text is read
once, whatever the number of rules.  Bytes that no rule can match end every
match that is under way, so the stretches between them are independent and are
read side by side, one byte of each at a time.  Where the automaton reports a
rule, the rule's own expression then gives the exact span, which may go on over
the lines that follow.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``group`` of a match must have ``least`` characters, else the match is dropped.

    ``rest`` continues ``pattern`` from its end and, unlike it, may match line ends.
    """

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    least: int = 0
    rest: str = ""


# A key ends with the line that names it again.  If that is missing before another key begins, the key is
# all lines of Base64 that follow, with the fields before them; line ends may be written as escapes.
_BREAK = r"(?:\s|\\[nr])"
_BASE64 = r"""(?:[A-Za-z0-9+/]{32,}+={0,2}|[A-Za-z0-9+/]++={0,2}(?=[\x20\t\r"',;]*+(?:\n|\\|\Z)))"""
KEY_BODY = (r"(?:(?:(?!-----BEGIN\x20)[\s\S])*?-----END\x20\1PRIVATE\x20KEY-----"
            rf"|(?:{_BREAK}*+(?:[A-Za-z-]++:[^\n\\]*+{_BREAK}++)*+{_BASE64})*+)")


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # Counted in the automaton itself, since nearly every word has a hexadecimal letter.
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----", rest=KEY_BODY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=30),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]+", least=40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]+", least=39),
)
RULES = BASE_RULES + MORE_RULES
REDACTED = "[REDACTED]"
SLICE_BYTES = 1 << 22
SPANS = "array<struct<kind:string,start:int,end:int>>"


class _Nfa:
    """States with moves on sets of bytes, built from a small regular-expression syntax.

    It knows literals, escapes, classes, groups, ``|`` and the quantifiers
    ``? * + {m} {m,} {m,n}``, all that the rules use.
    """

    def __init__(self) -> None:
        self.free: list[list[int]] = []                          # moves that read nothing
        self.moves: list[list[tuple[frozenset[int], int]]] = []  # moves on one byte of a set

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, pattern: str, start: int, ignore_case: bool) -> int:
        """Build ``pattern`` from ``start``; returns the state where it has matched."""
        self._text, self._at, self._fold = pattern, 0, ignore_case
        end = self._choice(start)
        if self._at != len(pattern):
            raise ValueError(f"cannot read {pattern!r} at {self._at}")
        return end

    def _peek(self) -> str:
        return self._text[self._at:self._at + 1]

    def _take(self) -> str:
        self._at += 1
        return self._text[self._at - 1]

    def _choice(self, start: int) -> int:
        end = self.state()
        while True:
            at = start
            while self._peek() not in ("", "|", ")"):
                at = self._repeated(at)
            self.free[at].append(end)
            if self._peek() != "|":
                return end
            self._take()

    def _repeated(self, start: int) -> int:
        atom = self._at
        end = self._atom(start)
        after = self._at
        quantifier = re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}").match(self._text, after)
        if not quantifier:
            return end
        least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(quantifier[0], (0, 0))
        if quantifier[1]:
            least = int(quantifier[1])
            most = int(quantifier[3]) if quantifier[3] else None if quantifier[2] else least

        def again(at: int) -> int:
            self._at = atom
            return self._atom(at)

        at = start if least == 0 else end
        for _ in range(least - 1):
            at = again(at)
        done = self.state()
        self.free[at].append(done)
        if most is None:
            loop = self.state()
            self.free[at].append(loop)
            self.free[again(loop)] += [loop, done]
        else:
            for _ in range(most - least):
                at = again(at)
                self.free[at].append(done)
        self._at = quantifier.end()
        return done

    def _atom(self, start: int) -> int:
        if self._peek() == "(":
            self._take()
            if self._text.startswith("?:", self._at):
                self._at += 2
            inner = self.state()
            self.free[start].append(inner)
            end = self._choice(inner)
            self._take()
            return end
        end = self.state()
        self.moves[start].append((self._class() if self._peek() == "[" else self._folded({self._byte()}), end))
        return end

    def _byte(self) -> int:
        char = self._take()
        if char == "\\" and self._peek() == "x":
            self._at += 3
            return int(self._text[self._at - 2:self._at], 16)
        return ord(self._take() if char == "\\" else char)

    def _class(self) -> frozenset[int]:
        self._take()
        chosen: set[int] = set()
        while self._peek() != "]":
            low = high = self._byte()
            if self._peek() == "-" and self._text[self._at + 1] != "]":
                self._take()
                high = self._byte()
            chosen.update(range(low, high + 1))
        self._take()
        return self._folded(chosen)

    def _folded(self, chosen: set[int]) -> frozenset[int]:
        same = {ord(chr(b).swapcase()) for b in chosen if b < 128 and chr(b).isalpha()} if self._fold else set()
        return frozenset(chosen | same)

    def closure(self, states: set[int]) -> frozenset[int]:
        open_, seen = list(states), set(states)
        while open_:
            new = set(self.free[open_.pop()]) - seen
            seen |= new
            open_ += new
        return frozenset(seen)


class Automaton:
    """The minimal deterministic automaton that reports rules at the first byte where they match."""

    def __init__(self, rules: tuple[Rule, ...]):
        nfa = _Nfa()
        root = nfa.state()
        ends, owner = {}, {}
        for number, rule in enumerate(rules):
            start = nfa.state()
            nfa.free[root].append(start)
            ends[nfa.add(rule.pattern, start, rule.ignore_case)] = number
            owner |= dict.fromkeys(range(start, len(nfa.free)), number)
        # Bytes that all moves treat alike are one class.
        sets = sorted({own for moves in nfa.moves for own, _ in moves}, key=sorted)
        kinds: dict[tuple[bool, ...], int] = {}
        self.class_of = np.array([kinds.setdefault(tuple(b in own for own in sets), len(kinds)) for b in range(256)])
        sample = [int(np.argmax(self.class_of == kind)) for kind in range(len(kinds))]
        # A match may start anywhere, so the start belongs to every set of states.
        begin = nfa.closure({root})
        numbers, order, table = {begin: 0}, [begin], []
        for states in order:
            # One report a stretch is enough, so a rule that has matched starts afresh.
            matched = {ends[state] for state in states if state in ends}
            states = begin | {state for state in states if owner.get(state) not in matched}
            moves = [move for state in states for move in nfa.moves[state]]
            row = []
            for byte in sample:
                after = nfa.closure({to for own, to in moves if byte in own}) | begin
                if after not in numbers:
                    numbers[after] = len(order)
                    order.append(after)
                row.append(numbers[after])
            table.append(row)
        reports = np.array([sum(1 << ends[state] for state in states if state in ends) for states in order])
        self.moves, self.reports, self.begin = _minimal(np.array(table), reports)
        self.resets = (self.moves == self.begin).all(axis=0)[self.class_of]

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(start, end, rules)`` of the stretches between resetting bytes in which some rule matches."""
        edges = np.flatnonzero(self.resets[data])
        starts, ends = np.r_[0, edges + 1], np.r_[edges, len(data)]
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")[:np.count_nonzero(lengths)]
        starts, lengths = starts[order], lengths[order]
        longer = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        width = self.moves.shape[1]
        classes = self.class_of[data].astype(np.int32)
        moves = (self.moves * width).ravel().astype(np.int32)  # a state is its row's offset
        reports = np.repeat(self.reports, width).astype(np.int32)
        state = np.full(len(starts), self.begin * width, dtype=np.int32)
        found = np.zeros(len(starts), dtype=np.int32)
        for step, active in enumerate(longer.tolist()):
            now = moves[state[:active] + classes[starts[:active] + step]]
            state[:active] = now
            found[:active] |= reports[now]
        hit = np.flatnonzero(found)
        return starts[hit], starts[hit] + lengths[hit], found[hit]


def _minimal(table: np.ndarray, reports: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge states that no continuation tells apart, by refining groups until they hold."""
    group = np.unique(reports, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, first = np.unique(group, return_index=True)
    return group[table[first]], reports[first], int(group[0])


class SecretScanner:
    """Finds the spans of all rules in texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self._rules = [(1 << number, rule, re.compile(rule.pattern.encode(), re.IGNORECASE * rule.ignore_case))
                       for number, rule in enumerate(rules)]
        self._whole = {1 << number: re.compile((rule.pattern + rule.rest).encode(), re.IGNORECASE * rule.ignore_case)
                       for number, rule in enumerate(rules) if rule.rest}
        self._automaton = Automaton(rules)
        if not self._automaton.resets[ord("\n")]:
            raise ValueError("patterns of rules must not match line ends")

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """For each text its ``(kind, start, end)``, in code points, by start and then by rule."""
        out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        first = 0
        while first < len(texts):
            coded, total = [], 0
            while first + len(coded) < len(texts) and total < SLICE_BYTES:
                coded.append(texts[first + len(coded)].encode(errors="replace"))
                total += len(coded[-1]) + 1
            self._scan(coded, out, first)
            first += len(coded)
        return out

    def _scan(self, texts: list[bytes], out: list[list[tuple[str, int, int]]], first: int) -> None:
        data = b"\n".join(texts)
        begins = np.cumsum([0] + [len(text) + 1 for text in texts])
        starts, ends, found = self._automaton.scan(np.frombuffer(data, np.uint8))
        owners = np.searchsorted(begins, starts, side="right") - 1
        exact: dict[int, list[tuple[int, int, int]]] = {}
        for start, end, rules, owner in zip(starts.tolist(), ends.tolist(), found.tolist(), owners.tolist()):
            for bit, rule, pattern in self._rules:
                if rules & bit:
                    exact.setdefault(owner, []).extend(
                        (start + match.start(), bit, start + match.end()) for match in pattern.finditer(data[start:end])
                        if len(match[rule.group]) >= rule.least)
        for owner, spans in exact.items():
            begin, text = int(begins[owner]), texts[owner]
            # Code points start at every byte but a continuation byte.
            points = None if text.isascii() else np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
            for start, bit, end in sorted(spans):
                start, end = start - begin, end - begin
                if bit in self._whole:
                    end = self._whole[bit].match(text, start).end()
                if points is not None:
                    start, end = int(points[start]) - 1, int(points[end - 1])
                out[first + owner].append((self._rules[bit.bit_length() - 1][1].kind, start, end))


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of secrets in a text as ``array<struct<kind, start, end>>``, in code points, end exclusive.

    Matches of one rule do not overlap, those of different rules may.  NULL and empty texts have none.
    """
    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = SecretScanner(rules)
        for texts in batches:
            found = scanner.spans([value or "" for value in texts])
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in own] for own in found], dtype=object)

    return scan(text)


def redact(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with every secret replaced by a placeholder; overlapping ones share it.  NULL stays NULL."""
    @F.pandas_udf("string")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = SecretScanner(rules)
        for texts in batches:
            found = scanner.spans([value or "" for value in texts])
            yield pd.Series([_without(value, own) if own else value for value, own in zip(texts, found)], dtype=object)

    return replace(text)


def _without(text: str, spans: list[tuple[str, int, int]]) -> str:
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], REDACTED]
        done = max(done, end)
    return "".join([*out, text[done:]])


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by base kind, all spans, and a digest of the base kinds' spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = [rule.kind for rule in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (docs.select("doc_id", find_secrets(F.col("text")).alias("found"))
            .select("doc_id", *map(count, base),
                    F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                    listed(F.col("found")).alias("spans")))
