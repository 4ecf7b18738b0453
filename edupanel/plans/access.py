"""University-access outlook: score bands, a forest classifier and its reports.

The band is a left-closed threshold on the objective mean (540, 620, 700), and the classifier sees
the five scores, so near-perfect accuracy is expected: the label derives from the features. The
split keeps each band's share: per band, the first 20% of rows in hash order are held out.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.functions import codebooks as cb
from edupanel.operators import models as M
from edupanel.operators.aggregates import round_half_even
from edupanel.plans import exam
from edupanel.session import materialize

SCORES = ("nu_nota_cn", "nu_nota_ch", "nu_nota_lc", "nu_nota_mt", "nu_nota_redacao")
FEATURES = (*SCORES, "renda_cod")
BANDS = tuple(label for _lo, _hi, label in cb.ACCESS_BANDS)


def access_rows_frame(cohort: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for c in (*SCORES, "renda_familiar", "nota_media_obj"):
        complete = complete & F.col(c).isNotNull()
    rows = cohort.filter(complete).withColumn("categoria", cb.access_band("nota_media_obj"))
    # Income levels present: a category list, at most a few dozen values.
    levels = sorted(r[0] for r in rows.select("renda_familiar").distinct().collect())
    codes = F.create_map(*[F.lit(x) for i, lvl in enumerate(levels) for x in (lvl, i)])
    rows = rows.withColumn("renda_cod", F.try_element_at(codes, F.col("renda_familiar")).cast("int"))
    rows = M.split_stratified(rows, "categoria", ["nu_inscricao", "ano"], "nu_inscricao")
    return rows.select("nu_inscricao", "ano", "rede", *SCORES, "renda_cod", "categoria", "conjunto")


def access_rows(spark: SparkSession, root: str) -> DataFrame:
    return materialize(access_rows_frame(exam.cohort(spark, root)))


def predicted(spark: SparkSession, root: str) -> DataFrame:
    rows = access_rows(spark, root)
    indexer = StringIndexer(inputCol="categoria", outputCol="_label", stringOrderType="alphabetAsc").fit(rows)
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    data = vec.transform(indexer.transform(rows))
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=100, maxDepth=8,
                                    maxBins=128, seed=42, cacheNodeIds=True).fit(data.filter(F.col("conjunto") == "treino"))
    back = IndexToString(inputCol="prediction", outputCol="categoria_prevista", labels=indexer.labels)
    return materialize(back.transform(forest.transform(data)).drop("_features", "rawPrediction", "probability"))


def outlook_frame(pred: DataFrame) -> DataFrame:
    totals = pred.groupBy("rede").agg(F.count(F.lit(1)).alias("total"))
    counts = pred.groupBy("rede", "categoria_prevista").agg(F.count(F.lit(1)).alias("n"))
    grid = totals.select("rede", "total", F.explode(F.array(*[F.lit(b) for b in BANDS])).alias("categoria_prevista"))
    out = grid.join(counts, ["rede", "categoria_prevista"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return out.select("rede", "categoria_prevista", "n", F.col("total").cast("long"),
                      round_half_even(100.0 * F.col("n") / F.col("total"), 1).alias("pct"))


def access_outlook(spark: SparkSession, root: str) -> DataFrame:
    return outlook_frame(predicted(spark, root))


def access_classification_report(spark: SparkSession, root: str) -> DataFrame:
    test = predicted(spark, root).filter(F.col("conjunto") == "teste")
    conf = test.groupBy("categoria", "categoria_prevista").agg(F.count(F.lit(1)).alias("c"))
    actual = conf.groupBy(F.col("categoria").alias("classe")).agg(F.sum("c").alias("suporte"))
    pred_pos = conf.groupBy(F.col("categoria_prevista").alias("classe")).agg(F.sum("c").alias("_pp"))
    tp = conf.filter(F.col("categoria") == F.col("categoria_prevista")).select(F.col("categoria").alias("classe"),
                                                                               F.col("c").alias("_tp"))
    per = (actual.join(pred_pos, "classe", "full").join(tp, "classe", "left")
           .fillna(0, ["suporte", "_pp", "_tp"]))
    prec = F.coalesce(F.try_divide(F.col("_tp"), F.col("_pp")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("_tp"), F.col("suporte")), F.lit(0.0))
    per = per.withColumn("precisao", prec.cast("double")).withColumn("revocacao", rec.cast("double"))
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precisao") * F.col("revocacao"),
                                                       F.col("precisao") + F.col("revocacao")), F.lit(0.0)))
    per = materialize(per.select("classe", "precisao", "revocacao", "f1", F.col("suporte").cast("long")))
    total = F.sum("suporte")
    acc = per.agg((F.sum(F.when(F.lit(True), F.col("revocacao") * F.col("suporte"))) / total).alias("f1"),
                  total.cast("long").alias("suporte"))
    acc = acc.select(F.lit("accuracy").alias("classe"), F.lit(None).cast("double").alias("precisao"),
                     F.lit(None).cast("double").alias("revocacao"), "f1", "suporte")
    macro = per.agg(F.lit("macro avg").alias("classe"), F.avg("precisao").alias("precisao"),
                    F.avg("revocacao").alias("revocacao"), F.avg("f1").alias("f1"), total.cast("long").alias("suporte"))
    def w(c):
        return (F.sum(F.col(c) * F.col("suporte")) / total).alias(c)

    weighted = per.agg(F.lit("weighted avg").alias("classe"), w("precisao"), w("revocacao"), w("f1"),
                       total.cast("long").alias("suporte"))
    return per.unionByName(acc).unionByName(macro).unionByName(weighted)


def access_band_pivot(spark: SparkSession, root: str) -> DataFrame:
    outlook = access_outlook(spark, root).withColumn(
        "setor", F.when(F.col("rede") == "Privada", "privada").otherwise("publica"))
    wide = outlook.groupBy("categoria_prevista").pivot("setor", ["privada", "publica"]).agg(F.avg("pct"))
    return wide.select("categoria_prevista", F.coalesce("privada", F.lit(0.0)).alias("privada"),
                       F.coalesce("publica", F.lit(0.0)).alias("publica"))
