"""Document quality filtering with per-rule failure bits, using only DataFrame operations.

Texts are read once, and their metrics are stored with one bit set for each failed rule. A policy is a bitmask over
those bits, so changing it or measuring each rule's contribution never requires rereading the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from scorelake.llm.columns import WHITE_SPACE, text_or_empty, with_struct_fields
from scorelake.sources.folders import HadoopPath

# Failure condition for each rule. Append only: a rule's position here is its bit in stored ``failure_bits`` values.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_capitals": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}


@dataclass(frozen=True)
class FilterPolicy:
    """A versioned set of quality rules. A document is kept only if it passes all of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    def keeps(self) -> Column:
        return col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = FilterPolicy("v1", ("few_words", "repeated_phrases"))
STANDARD_POLICY = FilterPolicy(
    "v2",
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "many_symbols",
        "short_words",
        "long_words",
        "many_capitals",
        "few_letters",
    ),
)
STRICT_POLICY = FilterPolicy("v3", (*STANDARD_POLICY.rules, "some_repeated_lines"))
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def _let_binding_sql(body: str, **bindings: str) -> str:
    """Wrap ``body`` in SQL bindings, each evaluated once, in order. Catalyst would inline plain aliases into lambdas."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


# Sorting makes identical trigrams adjacent; the leading hash only speeds up comparisons. Each repeated trigram then
# contributes its three words, minus any overlap with the previous one.
_REPEAT_WORDS_SQL = _let_binding_sql(
    "aggregate(transform(starts, (at, i) -> least(3, at - get(starts, i - 1))), 0L, (total, more) -> total + more)",
    phrases="transform(slice(words, 3, size(words)), (word, i) -> concat_ws(' ', words[i], words[i + 1], word))",
    windows="""IF(size(array_distinct(phrases)) = size(phrases), array(), sort_array(
        transform(phrases, (phrase, at) -> named_struct('lot', hash(phrase), 'phrase', phrase, 'at', at))))""",
    starts="""sort_array(filter(windows, (own, i) ->
        own.phrase = get(windows, i - 1).phrase OR own.phrase = get(windows, i + 1).phrase).at)""",
)


def _quality_metrics_sql() -> str:
    normalized_sql = "text"
    for char in WHITE_SPACE.replace(" ", ""):
        normalized_sql = f"replace({normalized_sql}, chr({ord(char)}), ' ')"
    return _let_binding_sql(
        rf"""named_struct(
            'n_words', bigint(size(words)),
            'word_chars', bigint(word_chars),
            'n_symbols', bigint(length(marks) - length(translate(marks, '#*$%&|<>', ''))),
            'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
            'n_repeat_words', {_REPEAT_WORDS_SQL},
            'n_lines', bigint(size(lines)),
            'n_capitals', bigint(length(marks) - length(non_letters)),
            'n_letters', bigint(word_chars - length(non_letters)))""",
        spaced=f"coalesce({normalized_sql}, '')",
        words="array_remove(split(spaced, ' '), '')",
        word_chars="length(replace(spaced, ' '))",
        lines=r"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
        marks=r"regexp_replace(spaced, r'[a-z \p{Ll}\p{Lo}\p{Lm}\p{Lt}\p{M}]+', '')",
        non_letters=r"regexp_replace(marks, r'\p{Lu}+', '')",
    )


def with_failure_bits(metrics: DataFrame) -> DataFrame:
    """Compute ``failure_bits`` from the metric columns. Can also backfill stored metrics after ``RULES`` changes."""
    bit_exprs = [
        f"IF({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    ]
    return metrics.withColumn("failure_bits", F.expr(" | ".join(bit_exprs)))


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    r"""Add the quality metrics and ``failure_bits``, computed per row. All metrics are zero for null or blank text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols`` counts characters
    in ``#*$%&|<>``. ``n_lines`` counts non-blank lines split on ``\n``, and ``n_dup_lines`` counts those that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    """
    return with_failure_bits(
        with_struct_fields(documents, F.expr(_quality_metrics_sql()))
    )


def write_quality_metrics(documents: DataFrame, path: str) -> DataFrame:
    """Write each row's ``doc_id`` and ``with_quality_metrics`` columns to a new directory, and read them back."""
    with_quality_metrics(
        documents.select("doc_id", text_or_empty().alias("text"))
    ).drop("text").write.parquet(path)
    return read_quality_metrics(documents.sparkSession, path)


def read_quality_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(HadoopPath(spark, path).glob)


def apply_policy(
    metrics: DataFrame, policy: FilterPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version used to compute it."""
    return metrics.withColumns({"kept": policy.keeps(), "policy": lit(policy.version)})


def ablate_rules(
    metrics: DataFrame, policies: Sequence[FilterPolicy] = POLICIES
) -> DataFrame:
    """Compute ablation statistics for each rule of each policy. Returns no rows if ``metrics`` is empty.

    ``n_kept`` counts documents that pass the policy, and ``n_failing`` those that fail the rule. ``n_regained`` and
    ``words_regained`` count the documents and words recovered by dropping only that rule from the policy. The input
    is pre-aggregated by ``failure_bits``.
    """
    rule_structs_sql = ", ".join(
        f"named_struct('policy', '{policy.version}', 'mask', {policy.mask}L, 'rule', '{rule}', 'bit', {1 << bit}L)"
        for policy in policies
        for bit, rule in enumerate(RULES)
        if rule in policy.rules
    )
    pattern_counts = metrics.groupBy("failure_bits").agg(
        count("*").alias("n"), F.sum("n_words").alias("n_words")
    )
    return (
        pattern_counts.selectExpr("*", f"inline(array({rule_structs_sql}))")
        .groupBy("policy", "rule")
        .agg(
            F.expr("sum(IF(failure_bits & mask = 0, n, 0)) AS n_kept"),
            F.expr("sum(IF(failure_bits & bit = bit, n, 0)) AS n_failing"),
            F.expr("sum(IF(failure_bits & mask = bit, n, 0)) AS n_regained"),
            F.expr("sum(IF(failure_bits & mask = bit, n_words, 0)) AS words_regained"),
        )
    )
