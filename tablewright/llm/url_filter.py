"""URL filtering using explicit rules first, then a tree of path templates learned per host.

A host's paths form a tree with one level per segment. Variable segments are replaced by a wildcard:
numbers and ids are detected by pattern, others by low frequency. The tree is traversed top-down,
and a branch keeps its literal segment only if its labels differ significantly from its siblings'.
All other branches are merged into the wildcard along with their subtrees. A template is blocked
based on its unwanted rate, smoothed towards the host's rate to avoid overfitting to a few labels.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.rows import unwrap_row, wrap_row
from tablewright.llm.staging import Scratch, stage
from tablewright.names import column
from tablewright.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

# A number or date, or a long hexadecimal id, with or without a file extension.
_VARIABLE_SEGMENT_PATTERN = (
    r"^([0-9][0-9_.-]*|(?=.*[0-9])[0-9a-fA-F-]{8,})(\.[A-Za-z0-9]+)?$"
)
_COUNT_COLUMNS = ("pages", "labelled", "unwanted")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a path prefix on a host and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ConfigError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_suffix = _lower_ascii(F.lit(f".{self.host}"))
        return F.concat(F.lit("."), host).endswith(host_suffix) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Configuration for learning path templates.

    levels        maximum tree depth; deeper segments collapse into one trailing wildcard
    min_pages     segments shared by fewer pages are treated as variable
    significance  minimum absolute z-score against its siblings for a branch to stay separate
    smoothing     prior weight in labels (host rate for templates, global rate for hosts)
    reject_from   smoothed unwanted rate at or above which a template is blocked
    """

    levels: int = 6
    min_pages: int = 5
    significance: float = 2.5
    smoothing: float = 5.0
    reject_from: float = 0.6

    def shape(self, path: Column) -> Column:
        """Normalize a path by dropping empty segments and replacing variable ones with ``*``."""
        segments = F.array_remove(F.split(path, "/"), "")

        def normalize_segment(segment: Column, depth: Column) -> Column:
            is_variable = (depth >= self.levels) | segment.rlike(
                _VARIABLE_SEGMENT_PATTERN
            )
            return F.when(is_variable, WILDCARD).otherwise(segment)

        return F.array_join(
            F.transform(F.slice(segments, 1, self.levels + 1), normalize_segment), "/"
        )

    def learn(self, pages: DataFrame) -> DataFrame:
        """Learn each shape's ``template`` and ``purity`` from ``host``, ``shape`` and ``label``."""
        shape_counts = pages.groupBy("host", "shape").agg(
            F.count("*").alias("pages"),
            F.count("label").alias("labelled"),
            F.count_if("label").alias("unwanted"),
        )
        with Scratch(pages.sparkSession) as scratch:
            leaves = scratch.stage(shape_counts.withColumn("template", F.lit("")))
            max_depth, total_labelled, total_unwanted = leaves.agg(
                F.max(F.size(F.split("shape", "/"))),
                F.sum("labelled"),
                F.sum("unwanted"),
            ).first()
            for level in range(1, (max_depth or 0) + 1):
                leaves = scratch.stage(self._descend(leaves, level))

            global_rate = self._smoothed(
                F.lit(total_unwanted or 0), F.lit(total_labelled or 0), F.lit(0.0)
            )
            label_counts = F.col("unwanted"), F.col("labelled")
            host_rate = self._smoothed(*label_counts, global_rate).alias("host_rate")
            host_rates = _sum_counts(leaves, "host").select("host", host_rate)
            purity = self._smoothed(*label_counts, F.col("host_rate")).alias("purity")
            templates = lookup(
                _sum_counts(leaves, "host", "template"), host_rates, "host"
            )
            scores = templates.select("host", "template", purity)
            return stage(
                lookup(leaves.drop(*_COUNT_COLUMNS), scores, ("host", "template"))
            )

    def _descend(self, leaves: DataFrame, level: int) -> DataFrame:
        """Append either the literal segment at ``level`` or a wildcard to each template."""
        parent_key = ("host", "template")
        branch_key = ("host", "template", "segment")
        leaves = leaves.withColumn(
            "segment", F.split_part("shape", F.lit("/"), F.lit(level))
        )
        active_leaves = leaves.filter("segment != ''")
        parent_counts = _sum_counts(active_leaves, *parent_key).selectExpr(
            *parent_key, "labelled AS all_labelled", "unwanted AS all_unwanted"
        )
        frequent_branches = _sum_counts(active_leaves, *branch_key).filter(
            F.col("pages") >= self.min_pages
        )
        significant_branches = (
            lookup(frequent_branches, parent_counts, parent_key)
            .filter(_sibling_z_score_squared() >= self.significance**2)
            .selectExpr(*branch_key, "segment AS name")
        )
        extended_template = F.concat(
            "template", F.lit("/"), F.coalesce("name", F.lit(WILDCARD))
        )
        template = F.when(F.col("segment") != "", extended_template).otherwise(
            F.col("template")
        )
        joined_df = lookup(leaves, significant_branches, branch_key)
        return joined_df.withColumn("template", template).drop("segment", "name")

    def _smoothed(self, unwanted: Column, labelled: Column, prior: Column) -> Column:
        return F.try_divide(
            unwanted + self.smoothing * prior, labelled + self.smoothing
        )


def classify_urls(
    pages: DataFrame,
    label: str | Column,
    rules: Sequence[UrlRule] = (),
    config: TemplateTreeConfig | None = None,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``template``, ``purity``, ``rule`` and
    ``verdict`` columns.

    ``label`` is true for unwanted pages, false for wanted pages, and null if unknown. The longest
    matching rule takes precedence, with block winning ties. If no rule matches, the template's
    purity determines the verdict. With no labels at all, the default is allow.

    A null URL, or one without ``://``, has an empty host and path. Every row is counted and
    classified, including duplicates. Input columns are preserved unless they share a name with an
    output column; drop large ones first, as they pass through a join. Empty input gives an empty
    result.
    """
    config = config or TemplateTreeConfig()
    host, path = split_url(F.col("url"))
    parsed_df = pages.select(
        wrap_row(pages),
        host.alias("host"),
        path.alias("path"),
        column(label).cast("boolean").alias("label"),
    ).withColumn("shape", config.shape(F.col("path")))

    matched_rule = F.when(F.lit(False), F.lit(["", ""]))
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    ):
        is_match = rule.fits(F.col("host"), F.col("path"))
        matched_rule = matched_rule.when(is_match, F.lit([rule.name, rule.verdict]))
    template_verdict = F.when(F.col("purity") >= config.reject_from, BLOCK).otherwise(
        ALLOW
    )
    output_columns = {
        name: F.col(name) for name in ("host", "path", "template", "purity")
    }
    output_columns.update(
        rule=matched_rule[0], verdict=F.coalesce(matched_rule[1], template_verdict)
    )
    return unwrap_row(
        lookup(parsed_df, config.learn(parsed_df), ("host", "shape")), output_columns
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://`` and the path up to ``?`` or ``#``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return _lower_ascii(host), path


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _sum_counts(leaves: DataFrame, *group_keys: str) -> DataFrame:
    return leaves.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _sibling_z_score_squared() -> Column:
    """Return the squared two-proportion z statistic, or null where it is undefined."""
    n_branch = F.col("labelled").cast("double")
    n_parent = F.col("all_labelled").cast("double")
    pooled_rate = F.try_divide("all_unwanted", n_parent)
    variance = F.try_divide(
        pooled_rate * (1 - pooled_rate) * n_branch * (n_parent - n_branch), n_parent
    )
    return F.try_divide((F.col("unwanted") - n_branch * pooled_rate) ** 2, variance)
