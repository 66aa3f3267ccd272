"""Per-client behaviour features, bot scoring and behaviour clusters.

Features are plain aggregations (requests per active hour, peak minute,
error and not-found shares, path-mix entropy, asset and API shares, agent
kinds), each computed with map-side partial aggregation, so a client sending
a third of all requests costs one row per task before any shuffle. Models
are Spark ML estimators trained on the feature table, one row per client.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import derive

# Agents that announce automation: crawlers, HTTP libraries, command-line
# tools and monitoring probes (case-insensitive).
AUTOMATED_AGENT_PATTERN = (r"(?i)(bot|crawl|spider|slurp|scan|probe|monitor|check|curl|wget|"
                           r"python-requests|python-urllib|httpclient|okhttp|go-http-client|"
                           r"java/|libwww|headless)")
# Static assets: scripts, styles, images and fonts.
ASSET_PATTERN = r"(?i)(^/static/|^/img/|\.(js|css|png|jpe?g|gif|webp|svg|ico|woff2?)$)"

# A blank or '-' agent is weaker evidence of automation than an announced one.
BLANK_AGENT_WEIGHT = 0.5

BEHAVIOUR_FEATURES = ["log_rate", "log_peak_minute", "error_share", "not_found_share",
                      "path_entropy", "distinct_path_share", "asset_share", "api_share",
                      "robots_share", "night_share"]
AGENT_FEATURES = ["automated_agent_share", "blank_agent_share"]


def client_features(requests: DataFrame) -> DataFrame:
    """One row per client (remote_ip) with its behaviour and agent features."""
    staged = requests.select(
        "remote_ip", "ts", "status", "user_agent",
        derive.path_clean(F.col("path")).alias("path_clean"))
    agent = F.col("user_agent")
    per_client = (staged.groupBy("remote_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(F.date_trunc("hour", "ts")).alias("active_hours"),
        F.avg((F.col("status") >= 400).cast("double")).alias("error_share"),
        F.avg((F.col("status") == 404).cast("double")).alias("not_found_share"),
        F.avg(F.coalesce(F.col("path_clean").rlike(ASSET_PATTERN), F.lit(False)).cast("double"))
        .alias("asset_share"),
        F.avg(F.coalesce(F.col("path_clean").startswith("/api/"), F.lit(False)).cast("double"))
        .alias("api_share"),
        F.avg((F.col("path_clean") == "/robots.txt").cast("double")).alias("robots_share"),
        F.avg((F.hour("ts") < 6).cast("double")).alias("night_share"),
        F.avg(F.coalesce(agent.rlike(AUTOMATED_AGENT_PATTERN), F.lit(False)).cast("double"))
        .alias("automated_agent_share"),
        F.avg((agent.isNull() | (agent == "-")).cast("double")).alias("blank_agent_share")))
    per_minute = (staged.groupBy("remote_ip", F.date_trunc("minute", "ts").alias("m")).count()
                  .groupBy("remote_ip").agg(F.max("count").alias("peak_minute")))
    totals = per_client.select("remote_ip", F.col("requests").alias("_t"))
    per_path = (staged.groupBy("remote_ip", "path_clean").count()
                .join(totals, "remote_ip")
                .withColumn("_p", F.col("count") / F.col("_t"))
                .groupBy("remote_ip")
                .agg((-F.sum(F.col("_p") * F.log(F.col("_p")))).alias("path_entropy"),
                     F.count(F.lit(1)).alias("distinct_paths")))
    return (per_client.join(per_minute, "remote_ip").join(per_path, "remote_ip")
            .withColumn("log_rate", F.log1p(F.col("requests") / F.col("active_hours")))
            .withColumn("log_peak_minute", F.log1p("peak_minute"))
            .withColumn("distinct_path_share", F.col("distinct_paths") / F.col("requests"))
            .fillna(0.0, BEHAVIOUR_FEATURES + AGENT_FEATURES))


def bot_scores(features: DataFrame, seed: int = 7) -> tuple[DataFrame, object]:
    """Scores every client's likelihood of being automated.

    Clients whose agents announce automation are labelled 1 and clients with
    only browser-like agents 0; a logistic regression on behaviour features
    alone learns from them and scores every client, so a script hiding
    behind a browser agent still scores high. bot_score combines the agent
    evidence with the behaviour score. Returns the scores and the fitted model.
    """
    labelled = features.withColumn(
        "label", F.when(F.col("automated_agent_share") >= 0.5, 1.0)
        .when((F.col("automated_agent_share") == 0) & (F.col("blank_agent_share") == 0), 0.0))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=BEHAVIOUR_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=100, probabilityCol="prob"),
    ]).fit(labelled.where(F.col("label").isNotNull()))
    scored = model.transform(labelled)
    behaviour = vector_to_array("prob")[1]
    agent_evidence = F.greatest(F.col("automated_agent_share"),
                                F.lit(BLANK_AGENT_WEIGHT) * F.col("blank_agent_share"))
    return (scored.select(
        "remote_ip", "requests", *BEHAVIOUR_FEATURES, *AGENT_FEATURES,
        behaviour.alias("behaviour_score"),
        F.greatest(agent_evidence, behaviour).alias("bot_score"))
        .withColumn("automated", F.col("bot_score") >= 0.5)), model


def behaviour_clusters(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Groups clients by behaviour and agent features with k-means (k clusters).

    Features are standardised first; each client gets a cluster id and its
    distance to the cluster centre, plus the cluster's size and mean rate.
    """
    cols = BEHAVIOUR_FEATURES + AGENT_FEATURES
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ]).fit(features)
    centers = model.stages[-1].clusterCenters()
    assigned = model.transform(features)
    spark = features.sparkSession
    centre_rows = [(i, [float(x) for x in c]) for i, c in enumerate(centers)]
    centre_df = spark.createDataFrame(centre_rows, "cluster int, centre array<double>")
    dist = F.sqrt(F.aggregate(
        F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    out = (assigned.join(F.broadcast(centre_df), "cluster")
           .select("remote_ip", F.col("cluster").cast("int"), dist.alias("distance"),
                   "requests", *cols))
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"),
                                       F.avg("log_rate").alias("cluster_log_rate"))
    return out.join(sizes, "cluster")
