"""Bulk question routing, guardrail tagging, evidence facts and context documents.

A question is split into words once.  Domains are scored by how many of their
words and neighbouring word pairs it has, as array intersections inside the row.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.plans.context import warehouse
from stratum.text.rules import (DOMAIN_PHRASES, DOMAIN_WORDS, MAX_QUESTION_LENGTH, PHRASE_WEIGHT, REFUSED, SECRETS)


def question_words(text: Column) -> Column:
    """Lower-case words in the singular: a final s goes, and ies becomes y."""
    split = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    singular = lambda w: (F.when(F.length(w) < 4, w).when(w.endswith("ies"), F.regexp_replace(w, "ies$", "y"))
                          .otherwise(F.regexp_replace(w, "(?<=[^s])s$", "")))
    return F.filter(F.transform(split, singular), lambda w: w != "")


def _shared(words: str, known: list[str]) -> Column:
    return F.size(F.array_intersect(words, F.array(*map(F.lit, known))))


def route(questions: DataFrame) -> DataFrame:
    """Primary domain, confidence and up to two related domains for every question.

    A word counts 1, a pair of words 3, and a word of the page's name 1.  The
    confidence is the primary domain's part of all points, with one point more to
    share.  A question without any known word goes to the executive domain.
    """
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    split = questions.withColumn("words", question_words(F.col("question"))).withColumn(
        "pairs", F.filter(pairs, lambda p: p.isNotNull())).withColumn("page_words", question_words(F.col("page")))
    points = [F.struct((_shared("words", words.split()) + PHRASE_WEIGHT * _shared("pairs", DOMAIN_PHRASES[domain])
                        + _shared("page_words", [domain, *words.split()])).alias("points"), F.lit(-place).alias("place"),
                       F.lit(domain).alias("domain")) for place, (domain, words) in enumerate(DOMAIN_WORDS.items())]
    scored = split.withColumn("ranked", F.sort_array(F.array(*points), asc=False))
    total = F.aggregate("ranked", F.lit(0), lambda a, x: a + x["points"])
    named = lambda k: F.when(F.get("ranked", F.lit(k))["points"] > 0, F.get("ranked", F.lit(k))["domain"])
    best = F.get("ranked", F.lit(0))["points"]
    return scored.select(*questions.columns, F.coalesce(named(0), F.lit("executive")).alias("primary_domain"),
                         F.round(best / (total + 1), 2).alias("confidence"), named(1).alias("related_domain_1"),
                         named(2).alias("related_domain_2"), best.alias("domain_score"))


def route_questions(spark: SparkSession, root: str) -> DataFrame:
    """Route every assistant question to a business domain with confidence and related domains."""
    return route(warehouse(spark, root).reference("copilot_questions").select("question_id", "page", "question")).drop(
        "question")


def _named(phrases: list[str]) -> str:
    """Pattern for any of the phrases, to the end of its word; a blank stands for blanks, _ or -."""
    return "(?:" + "|".join(re.escape(p).replace(r"\ ", r"[\s_-]*") for p in phrases) + r")(?!\w)"


def tag(questions: DataFrame) -> DataFrame:
    """Flags of each question, the first reason to refuse it, and whether it is allowed."""
    text = F.lower(F.trim(F.regexp_replace(F.coalesce("question", F.lit("")), r"\s+", " ")))
    flags = {"empty": F.length("text") == 0, "too_long": F.length("text") > MAX_QUESTION_LENGTH}
    for reason, (gap, actions, objects) in REFUSED.items():
        flags[reason] = F.col("text").rlike(
            rf"\b{_named(actions)}(?:\W+\w+){{0,{gap}}}?\W+{_named(objects)}")
    flags["secret_request"] = F.col("text").rlike(rf"(?<!\w){_named(SECRETS)}")
    order = ["empty", "too_long", "sql_mutation", "secret_request", "prompt_injection"]
    tagged = questions.withColumn("text", text).withColumns({f"is_{name}": flags[name] for name in order})
    reason = F.coalesce(*[F.when(F.col(f"is_{name}"), F.lit(name)) for name in order])
    return tagged.withColumn("reason", reason).withColumn("allowed", F.col("reason").isNull()).drop("text")


def guardrail_tagging(spark: SparkSession, root: str) -> DataFrame:
    """Tag every assistant question with guardrail flags and the first reason to refuse it."""
    return tag(warehouse(spark, root).reference("copilot_questions").select("question_id", "question")).drop("question")


# ------------------------------------------------------------------ evidence
def _numeric(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and not isinstance(f.dataType, T.BooleanType)]


def _text(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def evidence(view_name: str, df: DataFrame, max_columns: int = 10) -> DataFrame:
    """Row count, sums and means of the first numeric columns, and the top-ranked row's label."""
    nums = _numeric(df)[:max_columns]
    first_num, first_text = nums[0], _text(df)[0]
    aggs = [F.count(F.lit(1)).cast("double").alias("row_count")]
    for c in nums:
        aggs += [F.round(F.sum(F.col(c).cast("double")), 4).alias(f"sum_{c}"),
                 F.round(F.avg(F.col(c).cast("double")), 4).alias(f"mean_{c}")]
    top_key = F.struct(-F.col(first_num).cast("double"), F.col(first_text))
    aggs.append(F.min_by(F.struct(F.col(first_text).alias("l"), F.col(first_num).cast("double").alias("v")),
                         F.when(F.col(first_num).isNotNull(), top_key)).alias("_top"))
    row = df.agg(*aggs)
    metrics = ["row_count"] + [f"{k}_{c}" for c in nums for k in ("sum", "mean")]
    long = row.unpivot(["_top"], metrics, "metric", "value").select(
        F.lit(view_name).alias("view_name"), "metric", "value", F.lit(None).cast("string").alias("label"))
    top = row.select(F.lit(view_name).alias("view_name"), F.lit("top_label").alias("metric"),
                     F.col("_top.v").alias("value"), F.col("_top.l").alias("label"))
    return long.unionByName(top)


def view_evidence_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Evidence facts of the customer profile, revenue-at-risk and cloud FinOps views."""
    from stratum.plans.advanced import revenue_at_risk
    from stratum.plans.customer import customer_360
    from stratum.plans.operations import cloud_finops

    parts = [evidence("customer_360", customer_360(spark, root)),
             evidence("revenue_at_risk", revenue_at_risk(spark, root)),
             evidence("cloud_finops", cloud_finops(spark, root))]
    return reduce(lambda a, b: a.unionByName(b), parts)


# Views that ground each domain's answers, with a one-line definition each.
DOMAIN_VIEWS = {
    "executive": [("executive_kpis", "One-row scorecard across revenue, customers, subscriptions, support and cloud."),
                  ("business_health_score", "Weighted health score from six business components.")],
    "revenue": [("monthly_revenue", "Revenue, cost, profit and growth per month."),
                ("regional_performance", "Revenue, reach and share per sales region.")],
    "customer": [("customer_rfm", "Recency, frequency and monetary scores per customer."),
                 ("subscription_health", "Active and auto-renewing subscriptions per product.")],
    "product": [("product_revenue_rank", "Products ranked by revenue."),
                ("product_penetration", "Share of customers buying each product.")],
    "cloud": [("cloud_finops", "Usage, cost, reliability and carbon per product."),
              ("cloud_sustainability", "Carbon intensity and renewable share per datacenter.")],
    "market": [("market_opportunity", "Opportunity score per country."),
               ("fx_exposure", "Revenue exposure and volatility per currency.")],
    "support": [("support_sla_performance", "SLA compliance and volumes per severity."),
                ("support_resolution_percentiles", "Resolution-hour percentiles per severity.")],
    "ml": [("revenue_at_risk", "Composite churn-risk score and revenue at risk per customer."),
           ("subscription_renewal_risk", "Rule-based renewal risk per subscription.")],
}
SAMPLE_ROWS = 12


def _view_document(view: str, definition: str, df: DataFrame) -> DataFrame:
    """Definition, row count, sums of all numeric columns and the leading rows of a view, as JSON."""
    nums = _numeric(df)
    order = [F.col(nums[0]).desc_nulls_last()] if nums else []
    sample = df.orderBy(*order, df.columns[0]).limit(SAMPLE_ROWS)
    rows = sample.agg(F.collect_list(F.struct(*df.columns)).alias("rows"))
    metrics = df.agg(F.count(F.lit(1)).alias("row_count"),
                     *[F.round(F.sum(F.col(c).cast("double")), 4).alias(f"sum_{c}") for c in nums])
    return metrics.crossJoin(rows).select(
        F.lit(view).alias("view_name"),
        F.to_json(F.struct(F.lit(view).alias("view"), F.lit(definition).alias("definition"),
                           F.struct(*metrics.columns).alias("metrics"), F.col("rows").alias("sample_rows"))).alias("doc"))


def copilot_context_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON grounding document per business domain from its views' metrics, definitions and samples."""
    from stratum.plans.catalog import VIEWS

    parts = []
    for domain, views in DOMAIN_VIEWS.items():
        for view, definition in views:
            parts.append(_view_document(view, definition, VIEWS[view](spark, root))
                         .withColumn("domain", F.lit(domain)))
    docs = reduce(lambda a, b: a.unionByName(b), parts)
    return (docs.groupBy("domain")
            .agg(F.sort_array(F.collect_list(F.struct("view_name", "doc"))).alias("views"))
            .select("domain", F.size("views").alias("views_used"),
                    F.concat(F.lit('{"domain":"'), F.col("domain"), F.lit('","views":['),
                             F.concat_ws(",", F.transform("views", lambda v: v["doc"])), F.lit("]}"))
                    .alias("context_json")))
