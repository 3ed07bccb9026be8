"""Quality filtering by weak supervision.

Each rule is a labeling function that votes a document good or bad, or abstains. No ground-truth
labels are needed: rule accuracies are estimated by expectation-maximisation from their agreement
across the corpus. Documents are then filtered on their posterior probability of being good, so one
unreliable negative vote does not drop a good document, as it would if all rules had to pass.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.arrays import (
    spans_to_mask,
    distinct,
    first_occurrence_indices,
    sum_segments,
)
from tablewright.llm.batches import apply_text_udf
from tablewright.llm.hashing import mix_bits
from tablewright.llm.rows import ROW, unwrap_row, wrap_row
from tablewright.llm.words import Words

# The driver collects one count per vote pattern, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Byte values counted for each character class. A non-ASCII character is counted by its UTF-8 lead
# byte and treated as a letter.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_CHARACTER_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_exclamations": b"!",
}
_CHARACTER_CLASS_MASKS = {
    name: np.isin(np.arange(256), list(chars))
    for name, chars in _CHARACTER_CLASSES.items()
}

STATISTICS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_echoed_words",
    "n_short_words",
)
_STATISTICS_TYPE = pa.struct({name: pa.int64() for name in STATISTICS})

# Label model priors, and their weight as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class Rule:
    """A labeling function with two SQL predicates on ``STATISTICS``. Abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), -1).when(F.expr(self.good_if), 1).otherwise(0)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.05 * n_words"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters > 0.88 * word_chars"),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.2 * n_letters"),
    Rule(
        "exclamations",
        "n_exclamations > 0.3 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    Rule(
        "function_words",
        "n_short_words < 0.05 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
        "word_chars > 3 * n_words AND word_chars < 7.5 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.3 * n_words",
    ),
    Rule("echoes", "n_echoed_words > 0.3 * n_words", "n_echoed_words < 0.1 * n_words"),
    Rule(
        "vocabulary",
        "n_distinct_words < 0.6 * pow(n_words, 0.75)",
        "n_distinct_words > pow(n_words, 0.75)",
    ),
)

# Hard filter: reject documents that are too short or too repetitive, regardless of rule votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True, eq=False)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
    ) -> "LabelModel":
        """Fit the model by EM to vote patterns (rows of -1, 0, 1) and their counts."""
        is_positive, is_negative = votes > 0, votes < 0
        good_accuracy = np.full(votes.shape[1], _PRIOR_ACCURACY_ON_GOOD)
        bad_accuracy = np.full(votes.shape[1], _PRIOR_ACCURACY_ON_BAD)
        model = cls(_PRIOR_GOOD_SHARE, good_accuracy, bad_accuracy)
        posterior = model.probability(votes)
        for _ in range(max_iterations):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            good_accuracy = _smoothed(
                good_counts @ is_positive,
                good_counts @ (votes != 0),
                _PRIOR_ACCURACY_ON_GOOD,
            )
            bad_accuracy = _smoothed(
                bad_counts @ is_negative,
                bad_counts @ (votes != 0),
                _PRIOR_ACCURACY_ON_BAD,
            )
            # Constrain every rule to be no worse than chance to prevent label switching.
            bad_accuracy = np.maximum(bad_accuracy, 1 - good_accuracy)
            model = cls(
                _smoothed(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
                good_accuracy,
                bad_accuracy,
            )
            previous = posterior
            posterior = model.probability(votes)
            if np.allclose(posterior, previous, rtol=0, atol=1e-9):
                break
        return model

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a good document and the positive and negative vote weights."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self, votes: np.ndarray) -> np.ndarray:
        prior, pos_weights, neg_weights = self.log_odds()
        return 1 / (
            1 + np.exp(-prior - (votes > 0) @ pos_weights - (votes < 0) @ neg_weights)
        )


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    base_failure: str = BASE_FAILURE_CONDITION,
    threshold: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """Add the ``STATISTICS``, the rules' ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the posterior probability of a good document under ``model``, which is fitted to
    ``docs`` by default. ``kept`` is true if ``quality`` is at least ``threshold`` and
    ``base_failure`` is false. Texts are read twice and never shuffled.

    A null or empty text has all counts 0 and every rule abstains. All rows are used for fitting and
    scored, including duplicates; ids are ignored. Input columns are preserved unless an output
    column replaces them. Empty input produces an empty result.
    """
    prior, pos_weights, neg_weights = (model or fit_label_model(docs, rules)).log_odds()
    log_odds = F.lit(prior)
    for rule_idx, (pos_weight, neg_weight) in enumerate(
        zip(pos_weights.tolist(), neg_weights.tolist(), strict=True)
    ):
        log_odds += F.lit([neg_weight, 0.0, pos_weight])[F.col("votes")[rule_idx] + 1]
    quality = 1 / (1 + F.exp(-log_odds))
    base_failed = F.expr(base_failure)
    result_columns = {name: F.col(name) for name in (*STATISTICS, "votes")}
    result_columns.update(
        quality=quality,
        base_failed=base_failed,
        kept=~base_failed & (quality >= threshold),
    )
    return unwrap_row(_with_votes(docs, rules), result_columns)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, **kwargs
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with the input schema."""
    scored = score_quality(docs.select("text", wrap_row(docs)), rules, **kwargs)
    return unwrap_row(scored.filter("kept"), {})


def fit_label_model(docs: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all documents, in one pass."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ConfigError(f"give from 1 to {MAX_RULES} rules")
    patterns = sorted(_with_votes(docs, rules).groupBy("votes").count().collect())
    votes = np.array([votes for votes, _ in patterns]).reshape(-1, len(rules))
    return LabelModel.fit(votes, np.array([count for _, count in patterns]))


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the ``STATISTICS`` for each text.

    word_chars        code points in words
    n_lines           non-blank lines; ``n_dup_lines`` of them duplicate an earlier line
    n_repeat_words    words in a trigram that occurs at least twice in the text
    n_echoed_words    words equal to the preceding word
    n_short_words     words of up to three bytes that begin with a letter
    """
    words = Words(texts)
    raw = texts.cast(pa.binary()).to_pylist()
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in raw]
    )
    counts = {
        name: histograms[:, mask].sum(axis=1)
        for name, mask in _CHARACTER_CLASS_MASKS.items()
    }
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in raw]

    text_idx = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
    # Pack the text index above 48 hash bits, so keys match only for equal words in the same text.
    word_keys = text_idx << 48 | words.hashes >> 16
    equals_previous = np.zeros(len(words), bool)
    equals_previous[1:] = word_keys[1:] == word_keys[:-1]
    begins_with_letter = _CHARACTER_CLASS_MASKS["n_letters"][
        words.spaced[words.byte_bounds[:-1]]
    ]
    counts.update(
        n_words=words.counts,
        n_lines=[len(text_lines) for text_lines in lines],
        n_dup_lines=[len(text_lines) - len(set(text_lines)) for text_lines in lines],
        n_repeat_words=sum_segments(_repeated_phrase_mask(words), words.text_bounds),
        n_distinct_words=np.bincount(
            (distinct(word_keys) >> 48).view(np.int64), None, len(texts)
        ),
        n_echoed_words=sum_segments(equals_previous, words.text_bounds),
        n_short_words=sum_segments(
            begins_with_letter & (words.lengths <= 3), words.text_bounds
        ),
    )
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTICS], type=_STATISTICS_TYPE
    )


def _repeated_phrase_mask(words: Words, width: int = 3) -> np.ndarray:
    windows = words.windows(width)
    first_idx = first_occurrence_indices(
        windows.hashes ^ mix_bits(np.arange(len(words.counts)))[windows.texts]
    )
    duplicate_idx = np.flatnonzero(first_idx != np.arange(len(first_idx)))
    starts = windows.starts[np.append(duplicate_idx, first_idx[duplicate_idx])]
    return spans_to_mask(starts, starts + width, len(words))


def _with_votes(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return (
        docs.select(
            wrap_row(docs),
            apply_text_udf(docs, measure, _STATISTICS_TYPE).alias("statistics"),
        )
        .select(ROW, "statistics.*")
        .withColumn("votes", F.array(*[rule.vote() for rule in rules]))
    )


def _smoothed(successes: np.ndarray, total: np.ndarray, prior: float) -> np.ndarray:
    return (successes + _PRIOR_DOCUMENTS * prior) / (total + _PRIOR_DOCUMENTS)
