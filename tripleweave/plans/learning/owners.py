"""Table owner prediction from graph features.

A table belongs to several peer groups (``circle`` in column names): its schema, its catalog, the tables
that share a writer or a user with it, and so on. The candidate owners are the most frequent owner in each
group, the schema's owner and the accounts of the flows that write the table.
Each candidate's features include their exact ownership share, however small, in each of the table's peer
groups. A logistic regression is trained on the labelled tables, using leave-one-out counts that exclude
each table's own label.
"""

import operator
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    crc32,
    exp,
    expr,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from tripleweave.operators.frames import union_all
from tripleweave.operators.graph import Graph
from tripleweave.operators.joins import skew_join
from tripleweave.operators.patterns import A, Inverse, follow_path, match, optional
from tripleweave.plans.inputs import GraphInput, open_graph
from tripleweave.plans.learning.report import report_quality_metrics
from tripleweave.storage.scratch import Saved, materialize

# For each kind of peer group, the path from a table to the value that the group's tables share.
PEER_GROUP_PATHS = {
    "schema": ["tableInSchema"],
    "catalog": ["tableInSchema", "inCatalog"],
    "schema_owner": ["tableInSchema", "schemaOwnerEmail"],
    "writer": [Inverse(("notebookWriteTable", "pipelineWriteTable"))],
    "flow_account": [
        Inverse("pipelineWriteTable"),
        ("pipelineCreatorEmail", "pipelineRunAsEmail"),
    ],
    "user": [Inverse(("queryReadTable", "queryWriteTable")), "executedBy"],
}

_PEER_GROUP_KEYS = ["kind", "circle"]

# The numeric IDs of a table and its owner label.
_TABLE_KEYS = ["table", "own"]

# Candidate features: maximum share per kind of peer group, tables owned in the schema, and direct roles.
_FEATURE_EXPRESSIONS = {
    **{
        f"{kind}_share": f"max(if(kind = '{kind}', share, 0))"
        for kind in (*PEER_GROUP_PATHS, "platform")
    },
    "schema_tables": "max(if(kind = 'schema', log1p(votes), 0))",
    "owns_schema": "max(double(kind = 'schema_owner' AND is_named))",
    "runs_flow": "max(double(kind = 'flow_account' AND is_named))",
}


def suggest_table_owners(
    spark: SparkSession, source: GraphInput, output: str | None = None, fold: int = 0
) -> DataFrame:
    """Suggest an owner for each unowned table and for a 20% holdout of the owned tables.

    ``fold``, from 0 to 4, selects the holdout by the CRC-32 of the IRI. Tables with multiple owners are ignored.
    Returns ``table_iri, held_out, suggested_owner, confidence``. The ``owner_suggestion_quality`` table
    compares holdout accuracy with a baseline that predicts the most frequent owner in the table's schema.
    """
    graph = open_graph(spark, source)
    tables = materialize(
        optional(
            match(graph, ("?table_iri", A, "Table")),
            graph,
            ("?table_iri", "tableOwnerEmail", "?owner"),
        )
        .groupBy("table_iri")
        .agg(F.min("owner").alias("owner"), count("owner").alias("owners"))
        .filter("owners <= 1")
        .withColumn(
            "held_out",
            isnotnull("owner") & (crc32(col("table_iri").cast("binary")) % 5 == fold),
        )
    )
    candidates = Saved(
        _build_owner_candidates(
            graph, tables.selectExpr("table_iri", "if(held_out, NULL, owner) AS label")
        ),
        right=expr("count_if(nominee = label)"),
        wrong=expr("count_if(nominee != label)"),
    )

    confidence = _fit_confidence_model(candidates)
    suggestions = (
        candidates.rows.filter("label IS NULL")
        .groupBy("table_iri")
        .agg(
            min_by("nominee", struct(-confidence, "nominee")).alias("suggested_owner"),
            F.max(confidence).alias("confidence"),
            expr("min(if(commonest_in_schema, nominee, NULL)) AS baseline"),
        )
    )
    predictions = tables.filter("held_out OR owner IS NULL").join(
        suggestions, "table_iri", "left"
    )

    accuracy = predictions.filter("held_out").selectExpr(
        "count(*) AS held_out_tables",
        "avg(int(suggested_owner <=> owner)) AS model_accuracy",
        "avg(int(baseline <=> owner)) AS schema_baseline_accuracy",
    )
    report_quality_metrics(accuracy, "owner_suggestion_quality", output)
    return predictions.select("table_iri", "held_out", "suggested_owner", "confidence")


def _build_owner_candidates(graph: Graph, labels: DataFrame) -> DataFrame:
    """Build one row per ``table_iri`` and candidate owner (``nominee``), with the table's ``label`` and features.

    Tables, peer groups and owners get numeric IDs first, to keep long strings out of the large pairwise joins.
    """
    row_id = monotonically_increasing_id()
    owners = materialize(
        labels.dropna(subset="label").groupBy("label").count().withColumn("own", row_id)
    )
    tables = materialize(
        skew_join(labels, owners.drop("count"), "label", "left").withColumn(
            "table", row_id
        )
    )
    groups = [
        follow_path(graph, path).select("start", lit(kind), "end")
        for kind, path in PEER_GROUP_PATHS.items()
    ]
    groups.append(labels.select("table_iri", lit("platform"), lit("")))
    members = union_all(group.toDF("table_iri", *_PEER_GROUP_KEYS) for group in groups)
    members = materialize(skew_join(members, tables, "table_iri").drop("table_iri"))

    votes = materialize(
        members.dropna()
        .groupBy(*_PEER_GROUP_KEYS, "label", col("own").alias("owner"))
        .agg(count("*").alias("votes"))
    )
    group_stats = materialize(
        votes.groupBy(*_PEER_GROUP_KEYS)
        .agg(
            F.sum("votes").alias("size"),
            count("*").alias("owner_count"),
            F.max("votes").alias("most_votes"),
            expr("min_by(owner, (-votes, label)) AS commonest"),
        )
        .withColumn("circle_id", row_id)
    )
    votes = materialize(
        skew_join(votes, group_stats, _PEER_GROUP_KEYS).selectExpr(
            "circle_id",
            "owner",
            "kind",
            "votes",
            "size",
            "owner = commonest AS is_commonest",
        )
    )
    with_top_owner = materialize(
        skew_join(members, group_stats, _PEER_GROUP_KEYS).selectExpr(
            *_TABLE_KEYS,
            "circle_id",
            "owner_count",
            "if(most_votes > int(commonest <=> own), commonest, NULL) AS owner",
        )
    )

    # Schema owners and flow accounts are also candidates, provided they own at least one other table.
    roles = members.filter("kind IN ('schema_owner', 'flow_account')")
    roles = skew_join(roles, owners.toDF("circle", "count", "owner"), "circle").filter(
        "count > int(owner <=> own)"
    )
    candidates = materialize(
        union_all(df.select("table", "owner") for df in (with_top_owner, roles))
        .dropna()
        .distinct()
    )
    candidate_votes = _get_candidate_votes(
        with_top_owner.drop("owner"), candidates, votes
    ).selectExpr(
        "table",
        "owner",
        "kind",
        "votes - int(owner <=> own) AS votes",
        "(votes - int(owner <=> own)) / (size + int(own IS NULL)) AS share",
        "is_commonest",
        "false AS is_named",
    )
    features = (
        candidate_votes.union(
            roles.selectExpr("table", "owner", "kind", "0L", "0D", "false", "true")
        )
        .groupBy("table", "owner")
        .agg(
            expr("bool_or(kind = 'schema' AND is_commonest) AS commonest_in_schema"),
            *(
                expr(feature).alias(name)
                for name, feature in _FEATURE_EXPRESSIONS.items()
            ),
        )
    )
    features = skew_join(
        features, owners.selectExpr("own AS owner", "label AS nominee"), "owner"
    )
    features = skew_join(features, tables, "table")
    return features.select(
        "table_iri", "label", "nominee", "commonest_in_schema", *_FEATURE_EXPRESSIONS
    )


def _get_candidate_votes(
    members: DataFrame, candidates: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return the ``votes`` for a table's candidate owners in each of its peer groups.

    Each membership is joined first to the group's owners or the table's candidates, whichever are fewer. This
    avoids a fan-out of peer groups times candidates for heavily used tables.
    """
    with_counts = skew_join(
        members,
        candidates.groupBy("table").agg(count("*").alias("nominee_count")),
        "table",
    )
    via_candidates = skew_join(
        with_counts.filter("nominee_count <= owner_count"), candidates, "table"
    )
    via_candidates = skew_join(via_candidates, votes, ["circle_id", "owner"])
    via_owners = skew_join(
        with_counts.filter("nominee_count > owner_count"), votes, "circle_id"
    )
    via_owners = skew_join(via_owners, candidates, ["table", "owner"], "left_semi")
    return union_all(
        df.select(*_TABLE_KEYS, *votes.columns) for df in (via_candidates, via_owners)
    )


def _fit_confidence_model(candidates: Saved) -> Column:
    """Fit a logistic regression and return an expression for the probability that a candidate is the owner.

    Falls back to the candidate's mean peer group share if there are no positive or no negative examples.
    """
    if not (candidates.metrics["right"] and candidates.metrics["wrong"]):
        return expr(" + ".join(f"{kind}_share" for kind in PEER_GROUP_PATHS)) / len(
            PEER_GROUP_PATHS
        )
    examples = candidates.rows.filter("label IS NOT NULL").select(
        array_to_vector(array(*_FEATURE_EXPRESSIONS)).alias("features"),
        expr("double(nominee = label) AS label"),
    )
    model = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4).fit(examples)
    terms = (
        float(weight) * col(name)
        for name, weight in zip(_FEATURE_EXPRESSIONS, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-reduce(operator.add, terms, lit(model.intercept))))
