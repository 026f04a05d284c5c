"""URL filtering with explicit allow/block rules and path templates learned from labelled URLs.

Each host's paths form a prefix tree, which is traversed level by level. Rare or identifier-like
segments become wildcards, and sibling branches whose labels do not differ significantly are merged
so that their subtrees pool their label counts. Each path through the resulting tree is a template,
which is blocked when its purity (the smoothed fraction of bad URLs) is high.

There is no depth limit, and the same rules apply at every level. Only unlabelled branches are not
split, since all their children would have the same purity: the remaining path collapses to ``**``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.quoting import Sql, literal
from ticketmill.operators.joins import salted_join
from ticketmill.scratch import (
    materialize,
    materialize_counting,
    observe_metrics,
    coalesce_for_row_count,
)

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Numbers, dates and hexadecimal ids, followed by an optional file extension.
_IDENTIFIER_PATTERN = (
    r"^(?:[0-9][0-9_-]*|(?=[^.]*[0-9])[0-9A-Fa-f-]{8,})(\.[A-Za-z]{1,5})?\z"
)
_COUNT_COLUMNS = ("urls", "labelled", "bad")
_HAS_MORE_SEGMENTS = "size(shape) > level"


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The concatenated host and path. If several rules match, the longest takes precedence."""
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and scoring path templates."""

    # A segment with fewer URLs than this at its position in the tree becomes a wildcard.
    min_support: int = 5
    # Branches may be merged if they have enough labels and are within this many standard errors.
    min_labels: int = 5
    max_deviation: float = 2.0
    # Purity is smoothed towards ``prior``, with ``prior_weight`` as the pseudocount.
    prior: float = 0.2
    prior_weight: float = 4.0
    reject_at: float = 0.8


def apply_rules(pages_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)``; the last two are null if no rule matches."""
    when_clauses = " ".join(
        f"WHEN {_matches_rule(rule)} THEN array({literal(rule.name)}, {literal(rule.verdict)})"
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == "allow")
        )
    )
    match_sql = f"CASE {when_clauses} END" if rules else "cast(NULL AS array<string>)"
    return (
        _parse_urls(pages_df, "page_id")
        .selectExpr("*", f"{match_sql} AS ruling")
        .selectExpr(
            "page_id", "host", "path", "ruling[0] AS rule", "ruling[1] AS verdict"
        )
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule] = (),
    labelled: DataFrame | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, template, purity)`` per ``(page_id, url)``.

    The verdict, ``allow`` or ``block``, comes from the longest matching rule (``block`` wins ties)
    and falls back to the URL's template. Templates are learned from the pages' rule verdicts and
    from ``labelled``, which has a ``url`` and a boolean ``bad`` column; null means unlabelled.

    A null URL, or one without ``://``, has an empty host and path. An unlabelled template's purity
    equals the prior. Duplicate rows are all returned and counted, null ``page_id`` values are
    preserved, and other columns are ignored.
    """
    verdicts_df = materialize(
        apply_rules(pages_df, rules).selectExpr("*", _masked_path_segments())
    )
    examples_df = verdicts_df.selectExpr("host", "shape", "verdict = 'block' AS bad")
    if labelled is not None:
        labelled_examples_df = _parse_urls(labelled, "bad").selectExpr(
            "host", _masked_path_segments(), "bad"
        )
        examples_df = examples_df.union(labelled_examples_df)
    templates_df = learn_templates(examples_df, settings)
    template_verdict_sql = f"if(purity >= {settings.reject_at}, 'block', 'allow')"
    return salted_join(
        verdicts_df, templates_df, ["host", "shape"], "page_id, path"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, {template_verdict_sql}) AS verdict",
        "template",
        "purity",
    )


def learn_templates(examples_df: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return ``(host, shape, template, purity)`` per distinct shape in ``(host, shape, bad)``."""
    shapes_df = examples_df.groupBy("host", "shape").agg(
        F.expr("count(*) AS urls"),
        F.expr("count(bad) AS labelled"),
        F.expr("count_if(bad) AS bad"),
    )
    shapes_df, observation = observe_metrics(
        shapes_df, unfinished="count_if(size(shape) > 0)", count="count(*)"
    )
    shapes_df = materialize(shapes_df).selectExpr("*", "'' AS template", "0 AS level")
    n_shapes = observation.get["count"]
    n_pending = observation.get["unfinished"]
    while n_pending:
        shapes_df, n_pending = _advance_to_branch_points(shapes_df, n_shapes, settings)
        if n_pending:
            shapes_df, n_pending = _descend(shapes_df, n_shapes, settings)
    prior_bad_count = settings.prior * settings.prior_weight
    purity_sql = f"(sum(bad) + {prior_bad_count}D) / (sum(labelled) + {settings.prior_weight}D) AS purity"
    purity_df = shapes_df.groupBy("host", "template").agg(F.expr(purity_sql))
    return salted_join(
        shapes_df.drop("level", *_COUNT_COLUMNS),
        purity_df,
        ["host", "template"],
        "shape",
    )


def _advance_to_branch_points(
    shapes_df: DataFrame, n_shapes: int, settings: TemplateSettings
) -> tuple[DataFrame, int]:
    """Terminate unlabelled branches and advance the others to their next branch point.

    Before that point, each segment is either shared by all of the branch's URLs that reach its
    depth, or rare enough to become a wildcard. A span of any length therefore takes one iteration.
    """
    node_keys = ["host", "template"]
    segments_df = (
        shapes_df.filter(_HAS_MORE_SEGMENTS)
        .selectExpr(
            *node_keys,
            "urls",
            "labelled",
            "level",
            "posexplode(shape) AS (place, segment)",
        )
        .filter("place >= level")
        .groupBy(*node_keys, "place", "segment")
        .agg(F.expr("sum(urls) AS urls"), F.expr("sum(labelled) AS labelled"))
    )
    position_stats_df = segments_df.groupBy(*node_keys, "place").agg(
        F.expr(f"max(urls) >= {settings.min_support} AS named"),
        F.expr("count(*) > 1 AS varies"),
        F.expr("sum(labelled) AS labelled"),
    )
    branch_points_df = position_stats_df.groupBy(*node_keys).agg(
        F.expr("min(place) FILTER (WHERE named AND varies) AS fork"),
        F.expr("collect_list(place) FILTER (WHERE named AND NOT varies) AS common"),
        F.expr("max(labelled) AS labels"),
    )
    branch_points_df = branch_points_df.filter("labels > 0")
    next_level_sql = "least(fork, size(shape))"
    span_sql = f"""array_join(transform(slice(shape, level + 1, {next_level_sql} - level),
        (segment, n) -> concat('/', if(array_contains(common, level + n), segment, '*'))), '')"""
    suffix_sql = f"CASE WHEN NOT {_HAS_MORE_SEGMENTS} THEN '' WHEN common IS NULL THEN '/**' ELSE {span_sql} END"
    return _extend_templates(
        salted_join(shapes_df, branch_points_df, node_keys, "shape", "left"),
        n_shapes,
        suffix_sql,
        next_level_sql,
    )


def _descend(
    shapes_df: DataFrame, n_shapes: int, settings: TemplateSettings
) -> tuple[DataFrame, int]:
    """Extend each shape's template with the branch that its segment at ``level`` belongs to."""
    node_keys = ["host", "template"]
    shapes_df = shapes_df.withColumn("segment", F.expr("get(shape, level)"))
    majority_label_sql = (
        f"if(labelled >= {settings.min_labels}, 2 * bad > labelled, NULL) AS leans"
    )
    branches_df = (
        shapes_df.filter("segment IS NOT NULL")
        .groupBy(*node_keys, "segment")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        .filter(f"urls >= {settings.min_support}")
        .selectExpr("*", majority_label_sql)
    )
    branches_df = materialize(coalesce_for_row_count(branches_df, n_shapes))
    # Test each branch against the pooled siblings with the same majority label, not pairwise.
    pooled_df = (
        branches_df.groupBy(*node_keys, "leans")
        .agg(
            F.expr("sum(bad) / nullif(sum(labelled), 0) AS rate"),
            F.expr("min(segment) AS first_segment"),
            F.expr("count(*) AS siblings"),
        )
        .filter("siblings > 1")
    )
    # The 0.5 is a continuity correction for integer counts.
    is_similar = f"""abs(bad - rate * labelled) - 0.5
        <= {settings.max_deviation} * sqrt(labelled * rate * (1 - rate))"""
    branch_names_df = salted_join(
        branches_df, pooled_df, [*node_keys, "leans"], "segment", "left"
    ).selectExpr(
        *node_keys,
        "segment",
        f"if({is_similar}, concat('#like:', first_segment), segment) AS branch",
    )
    suffix_sql = "if(segment IS NULL, '', concat('/', coalesce(branch, '*')))"
    joined_df = salted_join(
        shapes_df, branch_names_df, [*node_keys, "segment"], "shape", "left"
    )
    return _extend_templates(joined_df, n_shapes, suffix_sql, "level + 1")


def _extend_templates(
    shapes_df: DataFrame, n_shapes: int, suffix_sql: Sql, next_level_sql: Sql
) -> tuple[DataFrame, int]:
    """Return the shapes with extended templates, and how many still have segments to process."""
    extended_df = shapes_df.selectExpr(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        f"concat(template, {suffix_sql}) AS template",
        f"{next_level_sql} AS level",
    )
    return materialize_counting(
        coalesce_for_row_count(extended_df, n_shapes), _HAS_MORE_SEGMENTS
    )


def _parse_urls(df: DataFrame, passthrough_col: str) -> DataFrame:
    host, path = (
        f"regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH_PATTERN}', {n})"
        for n in (1, 2)
    )
    lowercase_host = (
        f"translate({host}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"
    )
    return df.selectExpr(
        passthrough_col, f"{lowercase_host} AS host", f"{path} AS path"
    )


def _matches_rule(rule: Rule) -> Sql:
    matches_host = f"endswith(concat('.', host), {literal('.' + rule.host)})"
    return f"{matches_host} AND startswith(path, {literal(rule.path)})"


def _masked_path_segments() -> Sql:
    """Build SQL that splits the path into segments and masks identifiers with ``*``."""
    mask_sql = f"regexp_replace(segment, {literal(_IDENTIFIER_PATTERN)}, '*$1')"
    return (
        f"transform(array_remove(split(path, '/'), ''), segment -> {mask_sql}) AS shape"
    )
