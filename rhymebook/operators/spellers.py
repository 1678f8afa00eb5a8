"""Analyses of fanqie spellers: usage, attestation, speller classes and learning.

A fanqie spells a reading with two characters: the upper speller gives the
initial, the lower speller the rhyme and division. Traditional phonology
groups spellers into classes by chaining them through their own readings
(the speller of a speller's reading is in the same class). These jobs rebuild
that method at scale with aggregations, joins and an iterative components job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhymebook.functions import vocabulary as V
from rhymebook.functions.columns import initial_ordinal, rhyme_ordinal
from rhymebook.operators.components import connected_components, with_component_sizes
from rhymebook.operators.entries import attested_readings

ROLES = ("upper_speller", "lower_speller")


def _speller_uses(small_rhyme: DataFrame) -> DataFrame:
    """(role, speller, spelled) per small rhyme and role; spelled is the initial or the rhyme."""
    uses = F.explode(F.array(
        F.struct(F.lit("upper_speller").alias("role"), F.col("upper_speller").alias("speller"),
                 F.col("initial").alias("spelled")),
        F.struct(F.lit("lower_speller").alias("role"), F.col("lower_speller").alias("speller"),
                 F.col("rhyme").alias("spelled"))))
    return small_rhyme.select(uses.alias("u")).select("u.*").where(F.col("speller").isNotNull())


def speller_usage_counts(small_rhyme: DataFrame) -> DataFrame:
    """How often each speller is used, and how many initials (upper) or rhymes (lower) it spells."""
    return (_speller_uses(small_rhyme).groupBy("role", "speller")
            .agg(F.count(F.lit(1)).alias("small_rhymes"), F.countDistinct("spelled").alias("spelled")))


SPELLER_USAGE_COUNTS_SQL = """
SELECT role, speller, count(*) AS small_rhymes, count(DISTINCT spelled) AS spelled FROM (
  SELECT 'upper_speller' AS role, upper_speller AS speller, initial AS spelled FROM small_rhyme
  WHERE upper_speller IS NOT NULL
  UNION ALL
  SELECT 'lower_speller', lower_speller, rhyme FROM small_rhyme WHERE lower_speller IS NOT NULL)
GROUP BY role, speller
"""


def unattested_spellers(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """Spellers that are not themselves entered (with a reading) in the dictionary."""
    attested = attested_readings(headword, small_rhyme).select(F.col("headword").alias("speller")).distinct()
    usage = _speller_uses(small_rhyme).groupBy("role", "speller").agg(F.count(F.lit(1)).alias("small_rhymes"))
    return usage.join(attested, "speller", "left_anti").select("role", "speller", "small_rhymes")


UNATTESTED_SPELLERS_SQL = """
WITH uses AS (
  SELECT 'upper_speller' AS role, upper_speller AS speller FROM small_rhyme WHERE upper_speller IS NOT NULL
  UNION ALL
  SELECT 'lower_speller', lower_speller FROM small_rhyme WHERE lower_speller IS NOT NULL),
attested AS (
  SELECT DISTINCT h.headword FROM headword h JOIN small_rhyme s ON h.small_rhyme_id = s.small_rhyme_id)
SELECT role, speller, count(*) AS small_rhymes FROM uses
WHERE speller NOT IN (SELECT headword FROM attested)
GROUP BY role, speller
"""


def speller_classes(headword: DataFrame, small_rhyme: DataFrame, role: str) -> DataFrame:
    """Classes of upper or lower spellers, chained through the spellers' own readings.

    Nodes are the distinct spellers of the role. Speller x is linked to y when x
    is entered in a small rhyme spelled with y. Returns (speller, class,
    class_size), class being the smallest member of the component.
    """
    if role not in ROLES:
        raise ValueError(f"role must be one of {ROLES}")
    nodes = small_rhyme.where(F.col(role).isNotNull()).select(F.col(role).alias("node")).distinct()
    spelled_by = small_rhyme.where(F.col(role).isNotNull()).select("small_rhyme_id", F.col(role).alias("dst"))
    entered = headword.select("small_rhyme_id", F.col("headword").alias("src")).distinct()
    links = entered.join(spelled_by, "small_rhyme_id").select("src", "dst").distinct()
    labels = connected_components(nodes, links)
    return (with_component_sizes(labels, "class_size")
            .select(F.col("node").alias("speller"), F.col("component").alias("class"), "class_size"))


def upper_speller_classes(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    return speller_classes(headword, small_rhyme, "upper_speller")


def lower_speller_classes(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    return speller_classes(headword, small_rhyme, "lower_speller")


def speller_class_initial_agreement(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """How well each upper-speller class matches one initial.

    Per class: small rhymes spelled by its members, distinct initials, the
    most frequent initial (ties to the smallest code point) and its count.
    """
    classes = upper_speller_classes(headword, small_rhyme).select(F.col("speller").alias("upper_speller"), "class")
    counts = (small_rhyme.where(F.col("upper_speller").isNotNull())
              .join(classes, "upper_speller").groupBy("class", "initial").agg(F.count(F.lit(1)).alias("n")))
    best = F.struct(-F.col("n"), F.col("initial"))
    return counts.groupBy("class").agg(
        F.sum("n").alias("small_rhymes"), F.count(F.lit(1)).alias("initials"),
        F.min_by("initial", best).alias("main_initial"), F.max("n").alias("main_count"))


def learn_initial_from_upper_speller(small_rhyme: DataFrame) -> DataFrame:
    """Propose initials for small rhymes whose initial is unknown, from their upper speller.

    A speller's label is the initial of most known small rhymes it spells,
    ties to the smaller initial ordinal. Returns the proposal with its support
    and the speller's number of training rows.
    """
    known = F.col("initial").isin(V.known_initials())
    training = small_rhyme.where(F.col("upper_speller").isNotNull() & known)
    per_label = training.groupBy("upper_speller", "initial").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(-F.col("n"), initial_ordinal(F.col("initial")))
    model = per_label.groupBy("upper_speller").agg(
        F.min_by("initial", order).alias("predicted_initial"), F.max("n").alias("support"),
        F.sum("n").alias("training_rows"))
    targets = small_rhyme.where(F.col("upper_speller").isNotNull() & ~known)
    return targets.join(model, "upper_speller").select(
        "small_rhyme_id", "initial", "upper_speller", "predicted_initial", "support", "training_rows")


def learn_rhyme_from_lower_speller(small_rhyme: DataFrame) -> DataFrame:
    """Propose rhyme and division for small rhymes whose rhyme is unknown, from their lower speller.

    A speller's label is the (rhyme, division) of most known small rhymes it
    spells; ties go to the smaller rhyme ordinal (none last), then the rhyme in
    code-point order, then the smaller division.
    """
    known = F.col("rhyme").isin(V.known_rhymes())
    training = small_rhyme.where(F.col("lower_speller").isNotNull() & known)
    per_label = training.groupBy("lower_speller", "rhyme", "division").agg(F.count(F.lit(1)).alias("n"))
    no_ordinal = len(V.ORDERED_RHYMES) + 1
    order = F.struct(-F.col("n"), F.coalesce(rhyme_ordinal(F.col("rhyme")), F.lit(no_ordinal)),
                     F.col("rhyme"), F.col("division"))
    label = F.struct(F.col("rhyme").alias("r"), F.col("division").alias("d"))
    model = per_label.groupBy("lower_speller").agg(
        F.min_by(label, order).alias("label"), F.max("n").alias("support"), F.sum("n").alias("training_rows"))
    targets = small_rhyme.where(F.col("lower_speller").isNotNull() & ~known)
    return targets.join(model, "lower_speller").select(
        "small_rhyme_id", "rhyme", "lower_speller", F.col("label.r").alias("predicted_rhyme"),
        F.col("label.d").alias("predicted_division"), "support", "training_rows")


LEARN_INITIAL_FROM_UPPER_SPELLER_SQL = """
WITH known AS (SELECT * FROM (VALUES ('幫'),('滂'),('並'),('明'),('端'),('透'),('定'),('泥'),('來'),('知'),('徹'),('澄'),
  ('孃'),('精'),('清'),('從'),('心'),('邪'),('莊'),('初'),('崇'),('生'),('俟'),('章'),('昌'),('常'),('書'),('船'),('日'),
  ('見'),('溪'),('羣'),('疑'),('影'),('曉'),('匣'),('云'),('以')) AS k(initial)),
ordinals AS (SELECT initial, row_number() OVER () AS ordinal FROM known),
counts AS (
  SELECT s.upper_speller, s.initial, count(*) AS n FROM small_rhyme s
  WHERE s.upper_speller IS NOT NULL AND s.initial IN (SELECT initial FROM known) GROUP BY 1, 2),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.upper_speller ORDER BY c.n DESC, o.ordinal) AS rn,
    sum(c.n) OVER (PARTITION BY c.upper_speller) AS total
  FROM counts c JOIN ordinals o ON c.initial = o.initial)
SELECT s.small_rhyme_id, s.initial, s.upper_speller, r.initial AS predicted_initial, r.n AS support,
  CAST(r.total AS BIGINT) AS training_rows
FROM small_rhyme s JOIN ranked r ON s.upper_speller = r.upper_speller AND r.rn = 1
WHERE s.initial NOT IN (SELECT initial FROM known)
"""

LEARN_RHYME_FROM_LOWER_SPELLER_SQL = """
WITH ordered AS (SELECT unnest(['東','冬','鍾','江','支','脂','之','微','魚','虞','模','齊','祭','泰','佳','皆','夬','灰','咍',
  '廢','眞','臻','文','欣','元','魂','痕','寒','刪','山','仙','先','蕭','宵','肴','豪','歌','麻','陽','唐','庚','耕','清','青',
  '蒸','登','尤','侯','幽','侵','覃','談','鹽','添','咸','銜','嚴','凡']) AS rhyme),
ordinals AS (SELECT rhyme, row_number() OVER () AS ordinal FROM ordered),
known AS (SELECT rhyme FROM ordered UNION ALL SELECT * FROM (VALUES ('諄'), ('桓'), ('戈')) AS t(rhyme)),
counts AS (
  SELECT s.lower_speller, s.rhyme, s.division, count(*) AS n FROM small_rhyme s
  WHERE s.lower_speller IS NOT NULL AND s.rhyme IN (SELECT rhyme FROM known) GROUP BY 1, 2, 3),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.lower_speller
      ORDER BY c.n DESC, o.ordinal NULLS LAST, c.rhyme, c.division) AS rn,
    sum(c.n) OVER (PARTITION BY c.lower_speller) AS total
  FROM counts c LEFT JOIN ordinals o ON c.rhyme = o.rhyme)
SELECT s.small_rhyme_id, s.rhyme, s.lower_speller, r.rhyme AS predicted_rhyme, r.division AS predicted_division,
  r.n AS support, CAST(r.total AS BIGINT) AS training_rows
FROM small_rhyme s JOIN ranked r ON s.lower_speller = r.lower_speller AND r.rn = 1
WHERE s.rhyme NOT IN (SELECT rhyme FROM known)
"""


def fanqie_consistency(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """Check each small rhyme's fanqie against the spellers' own readings.

    A regular fanqie has an upper speller read with the same initial and a
    lower speller read with the same rhyme and division. Per small rhyme with
    a fanqie: upper_readings / lower_readings, the readings (small rhymes) the
    speller is entered under, and upper_agrees / lower_agrees, whether any of
    them matches; NULL agreement when the speller has no reading. Readings are
    reduced to distinct (speller, value) pairs before the equi-joins, so no
    small rhyme is paired with every reading of its spellers.
    """
    readings = attested_readings(headword, small_rhyme)
    read_as = readings.join(small_rhyme.select("small_rhyme_id", "initial", "rhyme", "division"), "small_rhyme_id")
    counts = readings.groupBy(F.col("headword").alias("speller")).agg(F.count(F.lit(1)).alias("n"))
    initials = read_as.select(F.col("headword").alias("upper_speller"), F.col("initial")).distinct()
    finals = read_as.select(F.col("headword").alias("lower_speller"), "rhyme", "division").distinct()

    spelled = small_rhyme.where(F.col("upper_speller").isNotNull()).select(
        "small_rhyme_id", "initial", "rhyme", "division", "upper_speller", "lower_speller")
    upper_n = counts.select(F.col("speller").alias("upper_speller"), F.col("n").alias("upper_readings"))
    lower_n = counts.select(F.col("speller").alias("lower_speller"), F.col("n").alias("lower_readings"))
    upper_hit = initials.withColumn("upper_hit", F.lit(True))
    lower_hit = finals.withColumn("lower_hit", F.lit(True))
    joined = (spelled.join(upper_n, "upper_speller", "left").join(lower_n, "lower_speller", "left")
              .join(upper_hit, ["upper_speller", "initial"], "left")
              .join(lower_hit, ["lower_speller", "rhyme", "division"], "left"))

    def agrees(hit: str, n: str):
        return F.when(F.col(n).isNotNull(), F.coalesce(F.col(hit), F.lit(False)))

    return joined.select(
        "small_rhyme_id", "upper_speller", F.coalesce("upper_readings", F.lit(0)).alias("upper_readings"),
        agrees("upper_hit", "upper_readings").alias("upper_agrees"),
        "lower_speller", F.coalesce("lower_readings", F.lit(0)).alias("lower_readings"),
        agrees("lower_hit", "lower_readings").alias("lower_agrees"))


FANQIE_CONSISTENCY_SQL = """
WITH readings AS (
  SELECT DISTINCT h.headword, s.small_rhyme_id, s.initial, s.rhyme, s.division
  FROM headword h JOIN small_rhyme s ON h.small_rhyme_id = s.small_rhyme_id)
SELECT s.small_rhyme_id, s.upper_speller,
  (SELECT count(*) FROM readings r WHERE r.headword = s.upper_speller) AS upper_readings,
  CASE WHEN EXISTS (SELECT 1 FROM readings r WHERE r.headword = s.upper_speller)
       THEN EXISTS (SELECT 1 FROM readings r WHERE r.headword = s.upper_speller AND r.initial = s.initial) END
    AS upper_agrees,
  s.lower_speller,
  (SELECT count(*) FROM readings r WHERE r.headword = s.lower_speller) AS lower_readings,
  CASE WHEN EXISTS (SELECT 1 FROM readings r WHERE r.headword = s.lower_speller)
       THEN EXISTS (SELECT 1 FROM readings r WHERE r.headword = s.lower_speller AND r.rhyme = s.rhyme
                    AND r.division = s.division) END AS lower_agrees
FROM small_rhyme s WHERE s.upper_speller IS NOT NULL
"""
