"""From the exam to university: applications linked to the exam rows of the people who sent them.

An application of year ``y`` uses the exam of ``y - 1``. The registration table names the participant
behind an application; its repeats count once and registrations without a participant link nothing.
Applications are summed per participant before they meet the exam rows, so one participant behind very
many applications stays a single row there.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel.functions import codebooks as cb
from edupanel.functions.text import APPROVED_TEXTS, ENROLLED_TEXTS, truthy_flag, upper_trim
from edupanel.operators.aggregates import exact_quantiles
from edupanel.plans import admissions as adm
from edupanel.plans import exam
from edupanel.session import materialize
from edupanel.sources import tables as T

UNLINKED = "Sem vínculo"
TRAIT_SCORES = ("nota_media_obj", "nu_nota_redacao")
TRAIT_LEVELS = {"rede": "Estadual", "renda_familiar": None, "escolaridade_mae": None}


def participant_links(registrations: DataFrame) -> DataFrame:
    """Distinct pairs of application and participant."""
    return registrations.select("application_id", "nu_inscricao").dropna().distinct()


def dated_applications(raw: DataFrame) -> DataFrame:
    """Every application of the country once, with the year of its exam, its offering and its outcome."""
    rows = adm.application_rows(raw).filter(F.col("ano").isNotNull()).dropDuplicates(["application_id"])
    return rows.select("application_id", "ano", (F.col("ano") - 1).alias("ano_exame"),
                       F.col("ies").alias("nome_ies"), upper_trim("curso").alias("curso"),
                       truthy_flag("aprovado_txt", APPROVED_TEXTS).alias("is_aprovado"),
                       truthy_flag("matricula_txt", ENROLLED_TEXTS).alias("is_matriculado"))


def access_journey_frame(cohort: DataFrame, applications: DataFrame, links: DataFrame) -> DataFrame:
    """Cohort rows with the number of applications, approvals and enrolments of the following year."""
    sent = (applications.join(links, "application_id")
            .groupBy("nu_inscricao", F.col("ano_exame").alias("ano"))
            .agg(F.count(F.lit(1)).alias("candidaturas"), F.sum("is_aprovado").alias("aprovacoes"),
                 F.sum("is_matriculado").alias("matriculas")))
    counts = ("candidaturas", "aprovacoes", "matriculas")
    return (cohort.join(sent, ["nu_inscricao", "ano"], "left")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in counts}))


def _journey(spark: SparkSession, root: str) -> DataFrame:
    return access_journey_frame(exam.cohort(spark, root), dated_applications(T.read_table(spark, root, T.ADMISSIONS)),
                                participant_links(T.read_table(spark, root, T.REGISTRATIONS)))


def participant_access_journey(spark: SparkSession, root: str) -> DataFrame:
    """Every participant of the cohort with what became of their applications in the following year."""
    return _journey(spark, root).select("nu_inscricao", "ano", "municipio", "rede", "nota_media_obj",
                                        "candidaturas", "aprovacoes", "matriculas")


def network_approvals_frame(cohort: DataFrame, applications: DataFrame, links: DataFrame) -> DataFrame:
    """Applications and approvals per year and school network of the previous year's exam."""
    people = cohort.select("nu_inscricao", (F.col("ano") + 1).alias("ano"), "rede")
    networks = (applications.select("application_id", "ano").join(links, "application_id")
                .join(people, ["nu_inscricao", "ano"]).groupBy("application_id").agg(F.min("rede").alias("rede")))
    counts = (applications.join(networks, "application_id", "left")
              .groupBy("ano", F.coalesce("rede", F.lit(UNLINKED)).alias("rede"))
              .agg(F.count(F.lit(1)).alias("candidatos"), F.sum("is_aprovado").cast("long").alias("aprovados")))
    sizes = people.groupBy("ano", "rede").agg(F.count(F.lit(1)).alias("participantes"))
    return counts.join(sizes, ["ano", "rede"], "left").select(
        "ano", "rede", "candidatos", "aprovados", "participantes",
        (F.col("aprovados") / F.col("participantes")).alias("aprovados_por_participante"))


def approvals_by_network_panel(spark: SparkSession, root: str) -> DataFrame:
    """Applications and approvals of region applicants by the network in which they sat the exam."""
    raw, region = adm.load(spark, root)
    applications = adm.regional_applications(raw, region).filter(F.col("ano").between(*adm.STUDY_YEARS))
    return network_approvals_frame(exam.cohort(spark, root), applications,
                                   participant_links(T.read_table(spark, root, T.REGISTRATIONS)))


def cutoff_frame(scores: DataFrame, approved: DataFrame, links: DataFrame) -> DataFrame:
    """Approvals per offering and year, with the lowest and the median score of those approved."""
    keys = ["ano", "nome_ies", "curso"]
    approved = approved.dropna(subset=keys)
    linked = approved.join(links, "application_id").join(
        scores.select("nu_inscricao", F.col("ano").alias("ano_exame"), "nota_media_obj"), ["nu_inscricao", "ano_exame"])
    marks = exact_quantiles(linked, keys, "nota_media_obj", {"nota_corte": 0.0, "nota_mediana": 0.5})
    return (approved.groupBy(*keys).agg(F.count(F.lit(1)).alias("aprovados")).join(marks, keys, "left")
            .select(*keys, "aprovados", F.coalesce("n", F.lit(0)).cast("long").alias("com_nota"),
                    "nota_corte", "nota_mediana", cb.access_band("nota_corte").alias("faixa")))


def course_cutoff_scores(spark: SparkSession, root: str) -> DataFrame:
    """Real cut-offs of every course offering of the country."""
    applications = dated_applications(T.read_table(spark, root, T.ADMISSIONS))
    approved = applications.filter((F.col("is_aprovado") == 1) & F.col("ano").between(*adm.STUDY_YEARS))
    return cutoff_frame(exam.curate_exam_frame(exam.load_raw_exam(spark, root), None), approved,
                        participant_links(T.read_table(spark, root, T.REGISTRATIONS)))


def approval_odds(rows: DataFrame, outcome: str = "aprovado") -> DataFrame:
    """Odds ratio of each trait from a logistic regression with a ridge penalty of half the squared coefficients.

    Scores are standardised; every level of a label gets a 0/1 column except the baseline of
    ``TRAIT_LEVELS``, or the first level where that one is absent. Levels come from fixed code books, so
    the columns are few. Without two different outcomes the result is empty.
    """
    schema = "variavel string, nivel string, razao_chances double"
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.min(outcome).alias("low"), F.max(outcome).alias("high"),
                     *[f(c).alias(f"{name}_{c}") for c in TRAIT_SCORES for name, f in (("mean", F.avg), ("dev", F.stddev_pop))],
                     *[F.sort_array(F.collect_set(c)).alias(c) for c in TRAIT_LEVELS]).first()
    if stats["low"] == stats["high"]:
        return rows.sparkSession.createDataFrame([], schema)
    terms = [(c, "", (F.col(c) - stats[f"mean_{c}"]) / (stats[f"dev_{c}"] or 1.0)) for c in TRAIT_SCORES]
    for c, usual in TRAIT_LEVELS.items():
        levels = sorted(stats[c])
        baseline = usual if usual in levels else levels[0]
        terms += [(c, level, (F.col(c) == level).cast("double")) for level in levels if level != baseline]
    names = [f"x{i}" for i in range(len(terms))]
    design = rows.select(F.col(outcome).cast("double").alias("label"), *[x.alias(name) for name, (_, _, x) in zip(names, terms)])
    design = materialize(design)
    # MLlib averages the loss over the rows, so the penalty is divided by their number too.
    model = LogisticRegression(regParam=1 / stats["n"], standardization=False, tol=1e-12, maxIter=1000)
    fitted = model.fit(VectorAssembler(inputCols=names, outputCol="features").transform(design))
    found = [(c, level, float(b)) for (c, level, _), b in zip(terms, fitted.coefficients)]
    return rows.sparkSession.createDataFrame(found, schema).withColumn("razao_chances", F.exp("razao_chances"))


def approval_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Traits that go with at least one approval, among participants who applied."""
    applied = _journey(spark, root).filter("candidaturas > 0").dropna(subset=[*TRAIT_SCORES, *TRAIT_LEVELS])
    rows = applied.select(*TRAIT_SCORES, *TRAIT_LEVELS, (F.col("aprovacoes") > 0).cast("int").alias("aprovado"))
    return approval_odds(materialize(rows))


EXPANSIONS = (10, 25, 50)


def extra_seats_frame(applications: DataFrame, scores: DataFrame, links: DataFrame, seats: DataFrame) -> DataFrame:
    """Unapproved applications that extra seats would take, with the smallest of ``EXPANSIONS`` (in percent) that does.

    Each offering fills its extra seats on its own: by score, then by application number. Applications without a
    score get none.
    """
    keys = ["ano", "nome_ies", "curso"]
    offers = seats.groupBy("ano", "nome_ies", upper_trim("nome_curso").alias("curso")).agg(F.sum("vagas").cast("long").alias("vagas"))
    offers = materialize(offers.withColumn("oferta", F.monotonically_increasing_id()))
    extra = [F.floor(F.col("vagas") * e / 100) for e in EXPANSIONS]
    most = offers.agg(F.max(extra[-1])).first()[0] or 0
    marks = scores.filter(F.col("nota_media_obj").isNotNull()).select("nu_inscricao", F.col("ano").alias("ano_exame"), "nota_media_obj")
    # Once an application has the number of its offering, names of institutions and courses need not be shuffled any more.
    wanted = (applications.filter("is_aprovado = 0").join(links, "application_id").join(offers, keys)
              .select("application_id", "nu_inscricao", "ano_exame", "oferta", "vagas"))
    scored = wanted.join(marks, ["nu_inscricao", "ano_exame"]).groupBy("application_id", "oferta", "vagas").agg(F.max("nota_media_obj").alias("_score"))
    # With a fixed bound on the place, tasks drop what can't get a seat before the offerings are put together.
    place = F.row_number().over(Window.partitionBy("oferta").orderBy(F.col("_score").desc(), "application_id"))
    ranked = scored.withColumn("_place", place).filter(F.col("_place") <= most)
    smallest = F.coalesce(*[F.when(F.col("_place") <= n, F.lit(e)) for e, n in zip(EXPANSIONS, extra)])
    return ranked.select("application_id", smallest.alias("expansao")).filter(F.col("expansao").isNotNull())


def expansion_panel(micro: DataFrame, taken: DataFrame) -> DataFrame:
    """The funnel of the applications ``micro`` for each of ``EXPANSIONS``, with those that get one of the seats ``taken``."""
    keys = ["municipio_candidato", "ano"]
    # One funnel for each expansion that first gives a seat, and one for applications without; their sums make the panel.
    parts = adm.funnel_panel(micro.join(taken, "application_id", "left"), "expansao")
    new = [F.sum(F.when(F.col("expansao") <= e, F.col("total_candidatos"))).alias(f"_{e}") for e in EXPANSIONS]
    panel = parts.groupBy(*keys).agg(*[F.sum(t).alias(t) for t in ("total_candidatos", "total_aprovados")], *new)
    options = F.inline(F.array(*[F.struct(F.lit(e).alias("expansao"), F.coalesce(f"_{e}", F.lit(0)).cast("long").alias("novos_aprovados")) for e in EXPANSIONS]))
    rows = panel.select(*keys, "total_candidatos", "total_aprovados", options)
    return rows.select(*keys, "expansao", "total_candidatos", "total_aprovados", "novos_aprovados",
                       ((F.col("total_aprovados") + F.col("novos_aprovados")) / F.col("total_candidatos")).alias("taxa_aprovacao"))


def seat_expansion_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Approval per municipality and year if every offering had 10, 25 or 50 percent more seats."""
    raw, region = adm.load(spark, root)
    people = exam.curate_exam_frame(exam.load_raw_exam(spark, root), None)
    taken = extra_seats_frame(dated_applications(raw), people, participant_links(T.read_table(spark, root, T.REGISTRATIONS)), T.read_table(spark, root, T.SEATS))
    micro = adm.regional_applications(raw, region).filter(F.col("ano").between(*adm.STUDY_YEARS))
    return expansion_panel(micro, taken)
