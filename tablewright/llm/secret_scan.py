"""Detect and redact credentials with one deterministic finite automaton (DFA) for all rules.

The combined DFA scans each byte once, regardless of the number of rules, and reports where matches
end. Per-rule automata resolve the exact spans, and run only around those infrequent positions.
"""

import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import lengths_to_offsets, flatten, find_run_offsets
from tablewright.llm.automaton import SEPARATOR, START_STATE, Automaton
from tablewright.llm.batches import apply_text_udf
from tablewright.names import column

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretRule:
    """A rule matching the prefix ``before`` followed by ``secret``. Only ``secret`` is redacted.

    The reported span covers ``secret``, or both parts if ``whole_match`` is set.

    Matches are leftmost-longest and non-overlapping. Secrets shorter than ``min_length`` bytes are
    filtered out afterwards, because a counted repetition in the pattern would need many more states.
    """

    kind: str
    secret: str
    before: str = ""
    min_length: int = 1
    ignore_case: bool = False
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        before=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        ignore_case=True,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of common tokens and keys.
RULES = (
    *BASE_RULES,
    SecretRule(
        "prefixed",
        r"(gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]+",
        min_length=24,
    ),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_.-]+", min_length=30),
    SecretRule(
        "bearer", before=r"Bearer\x20", secret=r"[A-Za-z0-9+/_.=-]+", min_length=20
    ),
    SecretRule("url_login", before="://", secret=r"[^\s:/@]+:[^\s/@]+@"),
    SecretRule(
        "private_key",
        before=r"PRIVATE\x20KEY-----\s*",
        secret=r"[A-Za-z0-9+/=]+([\r\n]+[A-Za-z0-9+/=]+)*",
        min_length=40,
    ),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column listing the ``kind``, ``start`` and ``end`` of each match.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are ordered by start
    and then by rule, and spans from different rules may overlap. A null or empty text has no spans.
    Rows are scanned independently without a shuffle, so ids and duplicates do not matter. Input
    columns are preserved, except that an existing ``secrets`` column is replaced.
    """
    return docs.withColumn(
        "secrets", apply_text_udf(docs, SecretScanner(rules).spans, _SPANS_TYPE)
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    placeholder: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    All rows and columns are preserved. Rows without secrets, including those with null text, are
    unchanged. For redacted rows, ``length_column`` is set to the new character count.
    """
    scanner = SecretScanner(rules)
    redacted = apply_text_udf(
        docs, lambda texts: scanner.redacted(texts, placeholder), pa.string()
    )
    updates = {"text": F.coalesce(redacted, "text")}
    if length_column:
        updates[length_column] = F.coalesce(F.length(redacted), column(length_column))
    return docs.withColumns(updates)


class SecretScanner:
    """A compiled rule set. Each transition table has at most ``automaton.MAX_STATES`` rows."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._matchers = [_Matcher(rule) for rule in rules]
        self.combined = Automaton.of(
            [matcher.whole for matcher in self._matchers], anywhere=True
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        spans_by_row = dict(self._search(texts, secret_only=False))
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    def redacted(self, texts: pa.Array, placeholder: str) -> pa.Array:
        """Return the redacted texts, with null for unchanged ones to avoid sending them back."""
        redacted_texts: list[str | None] = [None] * len(texts)
        for row, spans in self._search(texts, secret_only=True):
            text = texts[row].as_py()
            segments = []
            last_end = 0
            for _, start, end in spans:
                if start >= last_end:
                    segments.append(text[last_end:start])
                last_end = max(last_end, end)
            redacted_texts[row] = placeholder.join([*segments, text[last_end:]])
        return pa.array(redacted_texts, pa.string())

    def _search(
        self, texts: pa.Array, secret_only: bool
    ) -> Iterator[tuple[int, list[Span]]]:
        """Yield the row index and spans of each text with at least one match."""
        data, bounds = flatten(texts, SEPARATOR)
        states = self.combined.scan(data)
        hits = np.flatnonzero((self.combined.accepts > 0).take(states))
        rows = np.searchsorted(bounds, hits, "right") - 1
        for run_start, run_end in itertools.pairwise(find_run_offsets(rows)):
            row = int(rows[run_start])
            row_hits = hits[run_start:run_end]
            row_bytes = data[bounds[row] : bounds[row + 1]]
            ends, accept_masks = (
                row_hits + 1 - bounds[row],
                self.combined.accepts[states[row_hits]],
            )
            matches = sorted(
                (start, rule_idx, end, matcher.rule.kind)
                for rule_idx, matcher in enumerate(self._matchers)
                for start, end in matcher.spans(
                    row_bytes.tobytes(),
                    ends[accept_masks >> rule_idx & 1 > 0],
                    secret_only,
                )
            )
            if matches:
                char_offsets = lengths_to_offsets(row_bytes & 0xC0 != 0x80)
                yield row, [
                    (kind, char_offsets[start], char_offsets[end])
                    for start, _, end, kind in matches
                ]


class _Matcher:
    """Resolves one rule's match spans from candidate end offsets."""

    def __init__(self, rule: SecretRule):
        flags = re.IGNORECASE if rule.ignore_case else 0
        prefix, secret, self.whole = (
            re.compile(pattern.encode(), flags)
            for pattern in (
                rule.before,
                rule.secret,
                f"(?:{rule.before})(?:{rule.secret})",
            )
        )
        if secret.fullmatch(b""):
            raise ConfigError(f"the secret of the rule {rule.kind!r} can be empty")
        self.rule = rule
        self._before = Automaton.of([prefix])
        self._secret = Automaton.of([secret])
        self._backward = Automaton.of([self.whole], anywhere=True, backward=True)

    def spans(
        self, text: bytes, ends: np.ndarray, secret_only: bool
    ) -> Iterator[tuple[int, int]]:
        last_end = 0
        include_prefix = self.rule.whole_match and not secret_only
        for start in reversed(self._starts(text, ends)):
            if start >= last_end:
                last_end, secret_start = max(
                    (end, prefix_end)
                    for prefix_end in self._before.match_ends(text, start)
                    for end in self._secret.match_ends(text, prefix_end)[-1:]
                )
                if last_end - secret_start >= self.rule.min_length:
                    yield (start if include_prefix else secret_start), last_end

    def _starts(self, text: bytes, ends: np.ndarray) -> list[int]:
        """Return candidate start offsets in descending order, skipping text with no partial match."""
        transitions = memoryview(self._backward.transitions)
        accepts = memoryview(self._backward.accepts)
        starts, position = [], len(text)
        for end in reversed(ends.tolist()):
            state, position = START_STATE, min(position, end)
            while position > 0 and (state != START_STATE or position == end):
                position -= 1
                state = transitions[state, text[position]]
                if accepts[state]:
                    starts.append(position)
        return starts
