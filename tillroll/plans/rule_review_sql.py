"""DuckDB SQL reference queries for the rule review plans."""

from itertools import product

from tillroll.plans.common_sql import describe_sql, union_all

_NAME_PATTERN = r"""(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
_NAME_LIST_PATTERN = f" *{_NAME_PATTERN} *(?:, *{_NAME_PATTERN} *)*"


def _parse_side_sql(side: str) -> str:
    return rf"""CASE WHEN regexp_full_match({side}, $$(?s) *(?:frozenset\(\{{{_NAME_LIST_PATTERN}\}}\)|\[{_NAME_LIST_PATTERN}\]) *$$)
    THEN list_sort(list_distinct(list_transform(
        regexp_extract_all({side}, $$(?s){_NAME_PATTERN}$$), lambda quoted: regexp_replace(quoted[2:-2], '(?s)\\(.)', '\1', 'g')
    ))) END AS {side}"""


_PARSED_COLUMNS = (
    f"* REPLACE ({_parse_side_sql('antecedents')}, {_parse_side_sql('consequents')})"
)
_VALID_METRICS_CTE = "figures AS (SELECT * FROM saved_rules WHERE isfinite(support) AND isfinite(confidence) AND isfinite(lift))"
CLEAN_RULES = f"""{_VALID_METRICS_CTE},
rules AS (
    SELECT *, len(antecedents)::INT AS antecedent_len, len(consequents)::INT AS consequent_len,
        antecedent_len + consequent_len AS rule_length
    FROM (SELECT {_PARSED_COLUMNS} FROM figures) WHERE antecedents IS NOT NULL AND consequents IS NOT NULL
)"""
_SEGMENT_ROWS = """
segment_rows AS (
    SELECT file_name[15:-5] AS segment, * FROM segment_rule_files
    WHERE starts_with(file_name, 'rules_segment_') AND ends_with(file_name, '.csv')
)"""
_QUALITY_AGGREGATES = (
    "count(*) AS rule_count, avg(confidence) AS avg_confidence, avg(lift) AS avg_lift"
)

IMPORTED_RULES = f"""
WITH {CLEAN_RULES}
SELECT rule_id, antecedents, consequents, antecedent_len, consequent_len, rule_length, support, confidence, lift
FROM rules"""

RULE_LEADERBOARDS = f"WITH {CLEAN_RULES} " + union_all(
    f"""SELECT '{board}' AS board, (row_number() OVER (ORDER BY {order_by}, rule_id))::INT AS rank, rule_id,
        array_to_string(antecedents, ', ') AS antecedents_str, array_to_string(consequents, ', ') AS consequents_str,
        support, confidence, lift
    FROM rules QUALIFY rank <= {limit}"""
    for board, limit, order_by in (
        ("lift_top10", 10, "lift DESC, confidence DESC, support DESC"),
        ("lift_top15", 15, "lift DESC, confidence DESC"),
        ("confidence_top50", 50, "confidence DESC, lift DESC, support DESC"),
        ("confidence_top10", 10, "confidence DESC, lift DESC"),
    )
)

TOP_SCORED_RULES = f"""
WITH {CLEAN_RULES},
scored AS (
    SELECT rule_id, antecedents, consequents, confidence * lift AS rule_score, confidence * support AS stability_score,
        1 / rule_length AS explainability, lift * (1 - support) AS novelty,
        0.4 * confidence + 0.4 * (lift / nullif(max(lift) OVER (), 0))
            + 0.2 * (support / nullif(max(support) OVER (), 0)) AS quality_index
    FROM rules
)
SELECT score_name, (row_number() OVER (PARTITION BY score_name ORDER BY score DESC, rule_id))::INT AS rank,
    rule_id, antecedents, consequents, score
FROM scored UNPIVOT (score FOR score_name IN (rule_score, stability_score, explainability, novelty, quality_index))
QUALIFY rank <= 10"""

ACTIONABLE_RULES = f"""
WITH {CLEAN_RULES}
SELECT rule_id, row_number() OVER (ORDER BY confidence / rule_length DESC, rule_id) AS rank, antecedents, consequents,
    rule_length, confidence, lift, confidence / rule_length AS actionability
FROM rules"""

SWEET_SPOT_RULES = f"""
WITH {CLEAN_RULES}
SELECT (row_number() OVER (ORDER BY confidence / rule_length DESC, rule_id))::INT AS rank, rule_id, antecedents,
    consequents, confidence, lift, confidence / rule_length AS actionability
FROM rules
WHERE rule_length <= (SELECT median(rule_length) FROM rules) AND confidence >= (SELECT favg(confidence) FROM rules)
QUALIFY rank <= 10"""

CONSENSUS_RULES = f"""
WITH {_VALID_METRICS_CTE},
ranks AS (
    SELECT rule_id, rank() OVER (PARTITION BY measure ORDER BY figure DESC)
        + (count(*) OVER (PARTITION BY measure, figure) - 1) / 2 AS mean_rank
    FROM figures UNPIVOT (figure FOR measure IN (confidence, lift, conviction, jaccard, kulczynski))
)
SELECT (row_number() OVER (ORDER BY avg(mean_rank), rule_id))::INT AS rank, rule_id, avg(mean_rank) AS consensus_score
FROM ranks GROUP BY rule_id QUALIFY rank <= 10"""

PARETO_RULES = f"""
WITH {_VALID_METRICS_CTE}
SELECT rule_id, support, confidence, lift FROM figures r WHERE NOT EXISTS (
    SELECT 1 FROM figures o
    WHERE o.confidence >= r.confidence AND o.lift >= r.lift AND (o.confidence > r.confidence OR o.lift > r.lift)
)"""

_IS_REDUNDANT = """EXISTS (
    SELECT 1 FROM (SELECT *, unnest(antecedents) AS name FROM rules) o
    WHERE o.name = r.antecedents[1] AND o.consequents = r.consequents AND o.confidence >= r.confidence
        AND o.antecedent_len > r.antecedent_len AND list_has_all(o.antecedents, r.antecedents)
)"""

REDUNDANT_RULES = f"""
WITH {CLEAN_RULES}
SELECT rule_id, antecedents, consequents, confidence, {_IS_REDUNDANT} AS is_redundant FROM rules r"""

REDUNDANCY_COUNTS = f"SELECT is_redundant, count(*) AS rule_count FROM ({REDUNDANT_RULES}) GROUP BY is_redundant"

PRUNED_RULES = f"""
WITH {CLEAN_RULES}
SELECT rule_id, antecedents, consequents, support, confidence, lift FROM rules r WHERE NOT {_IS_REDUNDANT}"""

HIGH_IMPACT_RULES = f"""
WITH {_VALID_METRICS_CTE},
placed AS (
    SELECT *, count(*) OVER () - 1 AS last_place,
        least(count(*) OVER (ORDER BY confidence), count(*) OVER (ORDER BY lift)) - 1 AS weaker_place
    FROM figures
)
SELECT rule_id, confidence, lift, confidence >= 0.6 AND lift >= 2 AS passes_fixed,
    weaker_place >= 0.90 * last_place AS passes_q90, weaker_place >= 0.85 * last_place AS passes_q85
FROM placed WHERE passes_fixed OR passes_q85"""

RULE_SUMMARY = f"""
WITH {CLEAN_RULES}
SELECT count(*) AS rule_count, count(DISTINCT antecedents) AS distinct_antecedents,
    count(DISTINCT consequents) AS distinct_consequents, avg(support) AS avg_support,
    avg(confidence) AS avg_confidence, avg(lift) AS avg_lift, max(lift) AS max_lift, avg(lift) - 1 AS lift_gain
FROM rules"""

RULE_STATISTICS = f"WITH {CLEAN_RULES} " + union_all(
    f"SELECT '{metric}' AS metric, {describe_sql(metric)} FROM rules"
    for metric in ("support", "confidence", "lift", "antecedent_len", "consequent_len")
)

TOP_RULE_SIDES = f"""
WITH {CLEAN_RULES}
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, side_text))::INT AS rank, side_text,
    count(*) AS rule_count
FROM (
    SELECT 'antecedent' AS side, array_to_string(antecedents, ', ') AS side_text FROM rules
    UNION ALL SELECT 'consequent', array_to_string(consequents, ', ') FROM rules
)
GROUP BY side, side_text QUALIFY rank <= 10"""

ITEM_PARTICIPATION = f"""
WITH {CLEAN_RULES}
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, product_name))::INT AS rank, product_name,
    count(*) AS appearances
FROM (
    SELECT 'antecedent' AS side, unnest(antecedents) AS product_name FROM rules
    UNION ALL SELECT 'consequent', unnest(consequents) FROM rules
    UNION ALL SELECT 'either', unnest(antecedents || consequents) FROM rules
)
GROUP BY side, product_name QUALIFY rank <= if(side = 'either', 20, 15)"""

RULE_STRENGTH_CLASSES = f"""
WITH {_VALID_METRICS_CTE}
SELECT CASE
    WHEN confidence >= 0.7 AND lift >= 1.8 THEN 'Very Strong'
    WHEN confidence >= 0.5 AND lift >= 1.4 THEN 'Strong'
    WHEN confidence >= 0.3 AND lift >= 1.2 THEN 'Moderate'
    ELSE 'Weak'
END AS strength, count(*) AS rule_count
FROM figures GROUP BY ALL"""

_BINNED_METRICS = f"""{_VALID_METRICS_CTE},
long AS (SELECT rule_id, metric, v FROM figures UNPIVOT (v FOR metric IN (support, confidence, lift))),
spans AS (
    SELECT metric, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM long GROUP BY metric
),
bins AS (
    SELECT metric, bin::INT AS bin, lo + (hi - lo) * bin / 30 AS bin_start, lo + (hi - lo) * (bin + 1) / 30 AS bin_end
    FROM (SELECT *, unnest(range(30)) AS bin FROM spans)
),
binned AS (
    SELECT rule_id, metric, least(29, floor(30 * (v - lo) / (hi - lo)))::INT AS bin FROM long JOIN spans USING (metric)
)"""

RULE_METRIC_HISTOGRAMS = f"""
WITH {_BINNED_METRICS}
SELECT bins.*, count(rule_id) AS rule_count FROM bins LEFT JOIN binned USING (metric, bin) GROUP BY ALL"""

RULE_DENSITY = f"""
WITH {_BINNED_METRICS},
cells AS (
    SELECT rule_id, max(bin) FILTER (metric = 'support') * 30 + max(bin) FILTER (metric = 'lift') AS cell
    FROM binned GROUP BY rule_id
)
SELECT x.bin AS support_bin, y.bin AS lift_bin, x.bin_start AS support_start, y.bin_start AS lift_start,
    count(rule_id) AS rule_count
FROM range(900) grid(cell)
JOIN bins x ON x.metric = 'support' AND x.bin = cell // 30
JOIN bins y ON y.metric = 'lift' AND y.bin = cell % 30
LEFT JOIN cells USING (cell)
GROUP BY ALL"""

RULE_METRIC_CORRELATION = f"WITH {CLEAN_RULES} " + union_all(
    f"""SELECT '{a}' AS metric_a, '{b}' AS metric_b, count(*) AS pair_count,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM rules WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in product(
        (
            "support",
            "confidence",
            "lift",
            "rule_length",
            "leverage",
            "conviction",
            "jaccard",
        ),
        repeat=2,
    )
)

CONFIDENCE_SWEEP = f"""
WITH {_VALID_METRICS_CTE}
SELECT min_confidence, count(rule_id) AS rule_count, avg(lift) AS avg_lift
FROM (SELECT unnest([0.2, 0.3, 0.4, 0.5, 0.6])::DOUBLE AS min_confidence)
LEFT JOIN figures ON confidence >= min_confidence GROUP BY ALL"""

QUALITY_BY_RULE_LENGTH = f"WITH {CLEAN_RULES} SELECT rule_length, {_QUALITY_AGGREGATES} FROM rules GROUP BY ALL"

QUALITY_BY_SUPPORT_BIN = f"""
WITH {_VALID_METRICS_CTE},
neighbours AS (
    SELECT sorted[fifths // 5 + 1] AS below, sorted[(fifths + 4) // 5 + 1] AS above, fifths % 5 AS rest
    FROM (
        SELECT sorted, (len(sorted) - 1) * unnest(range(6)) AS fifths
        FROM (SELECT list(support ORDER BY support) AS sorted FROM figures)
    )
),
bins AS (
    SELECT (row_number() OVER (ORDER BY edge))::INT AS bin, edge AS bin_start,
        coalesce(lead(edge) OVER (ORDER BY edge), edge) AS bin_end
    FROM (SELECT DISTINCT below + (above - below) * rest / 5 AS edge FROM neighbours)
)
SELECT bins.*, {_QUALITY_AGGREGATES} FROM bins JOIN figures ON support <= bin_end AND (support > bin_start OR bin = 1)
GROUP BY ALL"""

SEGMENT_RULE_REPORT = f"""
WITH {_SEGMENT_ROWS},
segments AS (
    SELECT segment, count(*) AS num_rules, avg(confidence) AS avg_confidence, avg(lift) AS avg_lift
    FROM segment_rows GROUP BY segment
)
SELECT *, (row_number() OVER (ORDER BY avg_lift DESC NULLS LAST, avg_confidence DESC NULLS LAST, segment))::INT AS rank,
    if(num_rules < median(num_rules) OVER (), 'Sparse behavior / diverse baskets', 'Strong co-purchase structure')
        AS insight
FROM segments"""

TOP_RULES_PER_SEGMENT = f"""
WITH {_SEGMENT_ROWS}
SELECT segment, (row_number() OVER (
    PARTITION BY segment ORDER BY lift DESC NULLS LAST, confidence DESC NULLS LAST, rule_id
))::INT AS rank, rule_id, antecedents, consequents, confidence, lift
FROM segment_rows QUALIFY rank <= 5"""

SEGMENT_RULE_OVERLAP = f"""
WITH {_SEGMENT_ROWS},
signatures AS (SELECT DISTINCT segment, antecedents, consequents FROM (SELECT {_PARSED_COLUMNS} FROM segment_rows)),
segments AS (SELECT DISTINCT segment FROM segment_rows)
SELECT a.segment AS segment_a, b.segment AS segment_b, (
    SELECT count(*) FROM signatures x JOIN signatures y USING (antecedents, consequents)
    WHERE x.segment = a.segment AND y.segment = b.segment
) AS shared_rules
FROM segments a JOIN segments b ON a.segment < b.segment"""
