"""Models over the bank tables, trained and applied with Spark ML.

* ``proposal_approval_model`` -- gradient-boosted trees predicting whether a
  decided credit proposal is approved from amount, term and rate.
* ``transaction_anomaly_scores`` -- how far each transaction lies from its
  account's usual amounts (a z-score against per-account statistics).
* ``account_behaviour_clusters`` -- k-means segments of accounts by activity,
  volume, balance ratio and activity span.

Training data and features stay distributed; nothing is collected.  The
per-proposal and per-account feature tables are checkpointed to the shared
checkpoint folder before fitting, so iterative training re-reads a small
table instead of re-running the scans and aggregations behind it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caixa.functions import amount_to_balance
from caixa.operators.dedup import drop_repeated
from caixa.plans.curation import parsed_transactions
from caixa.session import checkpoint_dir
from caixa.sources.tables import read_table, read_tables

PROPOSAL_FEATURES = ("valor_proposta", "quantidade_parcelas", "taxa_juros_mensal")
HOLDOUT_MODULUS = 5


def decision_label(status: str = "status_proposta"):
    """1 for approved, 0 for rejected (trimmed, lower-cased); null otherwise."""
    s = F.lower(F.trim(F.col(status)))
    return F.when(s == "aprovada", F.lit(1.0)).when(s == "reprovada", F.lit(0.0))


def in_holdout(key: str = "cod_proposta"):
    """Rows kept out of training for evaluation: ``key % 5 = 0``."""
    return F.pmod(F.col(key), F.lit(HOLDOUT_MODULUS)) == 0


def proposal_features(propostas: DataFrame) -> DataFrame:
    """Distinct proposals with double features, missing-value flags and label."""
    p = drop_repeated(propostas, "cod_proposta")
    cols = [F.col(c).cast("double").alias(c) for c in PROPOSAL_FEATURES]
    flags = [F.col(c).isNull().cast("double").alias(f"{c}_ausente") for c in PROPOSAL_FEATURES]
    return p.select("cod_proposta", *cols, *flags, decision_label().alias("label"))


def proposal_approval_model(propostas: DataFrame, seed: int = 42) -> DataFrame:
    """``(cod_proposta, prob_aprovacao)`` for every distinct proposal.

    Trained on labelled proposals outside the holdout; missing features are
    imputed with training medians and flagged, so every proposal is scored.
    """
    checkpoint_dir(propostas.sparkSession)
    data = proposal_features(propostas).checkpoint()
    filled = [f"{c}_f" for c in PROPOSAL_FEATURES]
    imputer = Imputer(inputCols=list(PROPOSAL_FEATURES), outputCols=filled, strategy="median")
    assembler = VectorAssembler(
        inputCols=filled + [f"{c}_ausente" for c in PROPOSAL_FEATURES], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=5,
                        stepSize=0.1, seed=seed)
    train = data.where(F.col("label").isNotNull() & ~in_holdout())
    model = Pipeline(stages=[imputer, assembler, gbt]).fit(train)
    scored = model.transform(data)
    return scored.select("cod_proposta", vector_to_array("probability")[1].alias("prob_aprovacao"))


def grouped_auc(scored: DataFrame, group: str, score: str, label: str, slices: int = 1000) -> DataFrame:
    """``(group, auc)``: the area under each group's ROC curve, ties counting half; null unless both labels occur.

    Rows are first counted by score.  An approved row beats the rejected ones with
    a lower score: those of lower slices of the score's range, and those before it
    in its own slice, so that a large group is never ordered in one task.
    """
    ones, all_rows = F.sum(label), F.count(label)
    counts = (scored.groupBy(group, score).agg(ones.alias("p"), (all_rows - ones).alias("n"))
              .withColumn("slice", F.floor(F.col(score) * slices)))
    before = Window.partitionBy(group, "slice").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # one row a slice
    offsets = (counts.groupBy(group, "slice").agg(F.sum("n").alias("in_slice"))
               .select(group, "slice", F.coalesce(F.sum("in_slice").over(lower), F.lit(0.0)).alias("offset")))
    beaten = F.col("p") * (F.col("offset") + F.coalesce(F.col("inside"), F.lit(0.0)) + F.col("n") / 2)
    return (counts.withColumn("inside", F.sum("n").over(before)).join(offsets, [group, "slice"])
            .groupBy(group).agg(F.try_divide(F.sum(beaten), F.sum("p") * F.sum("n")).alias("auc")))


def proposal_approval_model_by_branch(agencias: DataFrame, vinculos: DataFrame, propostas: DataFrame) -> DataFrame:
    """``(cod_agencia, num_avaliadas, taxa_aprovacao, taxa_prevista, auc)`` for every branch.

    One model, that of :func:`proposal_approval_model`, is judged per branch on the
    labelled proposals it was not trained on.  A proposal belongs to the branch of
    the employee who handled it.  Branches whose rates or ``auc`` stand out decide
    otherwise than the common policy.
    """
    held = (propostas.where(in_holdout()).select("cod_proposta", "cod_colaborador", decision_label().alias("label"))
            .where("label is not null").distinct())
    links = vinculos.select("cod_colaborador", "cod_agencia").distinct()
    checkpoint_dir(propostas.sparkSession)
    scored = (held.join(links, "cod_colaborador").join(proposal_approval_model(propostas), "cod_proposta")
              .select("cod_agencia", "label", "prob_aprovacao").checkpoint())
    rates = scored.groupBy("cod_agencia").agg(
        F.count(F.lit(1)).alias("num_avaliadas"), (100 * F.avg("label")).alias("taxa_aprovacao"),
        (100 * F.avg("prob_aprovacao")).alias("taxa_prevista"))
    return (agencias.select("cod_agencia").join(rates, "cod_agencia", "left")
            .join(grouped_auc(scored, "cod_agencia", "prob_aprovacao", "label"), "cod_agencia", "left")
            .select("cod_agencia", F.coalesce("num_avaliadas", F.lit(0)).cast("long").alias("num_avaliadas"),
                    "taxa_aprovacao", "taxa_prevista", "auc"))


def transaction_anomaly_scores(transacoes: DataFrame, contas: DataFrame,
                               threshold: float = 3.0) -> DataFrame:
    """Per transaction: its account's mean and standard deviation of raw
    amounts, the z-score of the amount, the amount-to-balance ratio and a flag
    when the absolute z-score reaches ``threshold``.

    The score compares an amount with the account's *other* amounts, so that it
    cannot hide in its own mean and even a small account can stand out.  Both
    follow from the account's count, mean and deviation, which are aggregated
    (partial aggregation absorbs hot accounts) and joined back.  Unknown amounts
    score null, and so do those with fewer than two others or others without
    spread; none of these is flagged.
    """
    stats = (transacoes.where(F.col("num_conta").isNotNull()).groupBy("num_conta")
             .agg(F.avg("valor_transacao").alias("media_conta"),
                  F.stddev_samp("valor_transacao").alias("desvio_conta"),
                  F.count("valor_transacao").alias("n_valores"))
             .join(contas.select("num_conta", "saldo_disponivel"), "num_conta", "left"))
    t = transacoes.join(stats, "num_conta", "left")
    n, away = F.col("n_valores"), F.col("valor_transacao") - F.col("media_conta")
    others = F.nullif(n - 1, F.lit(0))
    all_squares = F.col("desvio_conta") * F.col("desvio_conta") * others
    squares = all_squares - away * away * n / others
    # What rounding leaves of equal amounts is no spread.
    z = F.when((n > 2) & (squares > 1e-12 * all_squares), away * n / others / F.sqrt(squares / F.nullif(n - 2, F.lit(0))))
    return t.select(
        "cod_transacao", "num_conta", "valor_transacao", "media_conta", "desvio_conta",
        z.alias("z_score"),
        amount_to_balance("valor_transacao", "saldo_disponivel").alias("valor_vs_saldo"),
        F.coalesce(F.abs(z) >= threshold, F.lit(False)).alias("anomala"),
    )


def account_features(transacoes: DataFrame, contas: DataFrame) -> DataFrame:
    """Per account with transactions: frequency, absolute volume, mean
    amount-to-balance ratio and activity span in days."""
    p = parsed_transactions(transacoes).where(F.col("num_conta").isNotNull())
    bal = contas.select("num_conta", "saldo_disponivel")
    per = p.groupBy("num_conta").agg(
        F.count(F.lit(1)).alias("freq_transacoes"),
        F.coalesce(F.sum(F.abs("valor_bruto")), F.lit(0.0)).alias("volume_absoluto"),
        F.min("data_transacao").alias("_first"), F.max("data_transacao").alias("_last"))
    span = F.coalesce((F.unix_seconds("_last") - F.unix_seconds("_first")) / 86400.0, F.lit(0.0))
    ratio = F.coalesce(amount_to_balance(F.col("volume_absoluto") / F.col("freq_transacoes"),
                                         "saldo_disponivel"), F.lit(0.0))
    return per.join(bal, "num_conta", "left").select(
        "num_conta", "freq_transacoes", "volume_absoluto", ratio.alias("razao_saldo"),
        span.alias("dias_atividade"))


def account_behaviour_clusters(transacoes: DataFrame, contas: DataFrame, k: int = 4,
                               seed: int = 42) -> DataFrame:
    """k-means segments of accounts on log-scaled, standardised features."""
    checkpoint_dir(transacoes.sparkSession)
    f = account_features(transacoes, contas).checkpoint()
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"{c}_log")
            for c in ("freq_transacoes", "volume_absoluto", "dias_atividade")]
    signed = F.signum("razao_saldo") * F.log1p(F.abs("razao_saldo"))
    data = f.select("*", *logs, signed.alias("razao_saldo_log"))
    inputs = ["freq_transacoes_log", "volume_absoluto_log", "dias_atividade_log", "razao_saldo_log"]
    stages = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = stages.fit(data)
    return model.transform(data).select(
        "num_conta", "freq_transacoes", "volume_absoluto", "razao_saldo", "dias_atividade",
        F.col("cluster").cast("bigint").alias("cluster"))


# Job wrappers ---------------------------------------------------------------

def proposal_approval_model_by_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("agencias", "colaborador_agencia", "propostas_credito"))
    return proposal_approval_model_by_branch(*t.values())


def proposal_approval_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return proposal_approval_model(read_table(spark, data_dir, "propostas_credito"))


def transaction_anomaly_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("transacoes", "contas"))
    return transaction_anomaly_scores(t["transacoes"], t["contas"])


def account_behaviour_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("transacoes", "contas"))
    return account_behaviour_clusters(t["transacoes"], t["contas"])
