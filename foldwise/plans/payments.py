"""Card payments: labelled (train) and later unlabelled (test) payments with an optional
identity side table.  Jobs build card-holder keys, group statistics, encodings, drift and
screening reports, folds and metrics.

Both payment tables are read with declared schemas and stacked with a ``split`` column
(``train`` / ``test``), so pooled encoders see one DataFrame.  The ``*_SQL`` constants
state results in plain SQL over the raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import scalars as S
from foldwise.operators import clean as CL
from foldwise.operators import encode as E
from foldwise.operators import folds as V
from foldwise.operators import metrics as M
from foldwise.operators import neighbours as N
from foldwise.operators import panel as P
from foldwise.operators import profile as A
from foldwise.operators.ordering import average_rank, null_safe_join
from foldwise.operators.relational import enrich, seen_in_other_split, stack_splits
from foldwise.sources.schemas import C_COLUMNS, D_COLUMNS, M_COLUMNS, SCHEMAS
from foldwise.sources.tables import read_table, save_stage
from foldwise.workspace import join_path, run_dir

ID = "TransactionID"
ORIGIN = "2017-11-30 00:00:00"
FOLDS = 5

TEST_COLUMNS = [f.name for f in SCHEMAS["card_txn_test"].fields]
TRAIN_COLUMNS = [f.name for f in SCHEMAS["card_txn_train"].fields]
NUMERIC_TRAIN = [f.name for f in SCHEMAS["card_txn_train"].fields if f.dataType.typeName() in ("integer", "long", "double")]
NUMERIC_TEST = [f.name for f in SCHEMAS["card_txn_test"].fields if f.dataType.typeName() in ("integer", "long", "double")]
# Columns present in both tables, in table order.
COMMON = [c for c in TRAIN_COLUMNS if c in TEST_COLUMNS]
CATEGORICAL = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", *M_COLUMNS]
IDENTITY_COLUMNS = [f.name for f in SCHEMAS["card_identity"].fields]

POOLED_SQL = """
  SELECT 'train' AS split, * FROM card_txn_train
  UNION ALL BY NAME
  SELECT 'test' AS split, * FROM card_txn_test
"""


def train_payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_txn_train")


def test_payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_txn_test")


def pooled_payments(spark: SparkSession, root: str) -> DataFrame:
    """Both payment tables stacked by name with a ``split`` column (test has NULL label)."""
    return stack_splits({"train": train_payments(spark, root), "test": test_payments(spark, root)})


# ---------------------------------------------------------------- identity and strings

def enrich_payments_with_identity(spark: SparkSession, root: str) -> DataFrame:
    """Every payment of both splits with identity device fields and a presence marker."""
    ident = read_table(spark, root, "card_identity").select(ID, "DeviceType", "DeviceInfo", "id_30")
    out = enrich(pooled_payments(spark, root).select(ID, "split"), ident, ID, marker="had_id")
    return out.select(ID, "split", F.col("had_id").cast("int"), "DeviceType", "DeviceInfo", "id_30")


ENRICH_PAYMENTS_WITH_IDENTITY_SQL = f"""
WITH pooled AS ({POOLED_SQL})
SELECT p.TransactionID, p.split, CAST(i.TransactionID IS NOT NULL AS INTEGER) AS had_id,
       i.DeviceType, i.DeviceInfo, i.id_30
FROM pooled p LEFT JOIN card_identity i ON i.TransactionID = p.TransactionID
"""


def split_identity_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed parts of OS, browser, screen, match status and device strings."""
    ident = read_table(spark, root, "card_identity")
    return ident.select(
        ID,
        S.letters_only("id_30").alias("os_name"), S.digits_only("id_30").alias("os_version"),
        S.letters_only("id_31").alias("browser_name"), S.digits_only("id_31").alias("browser_version"),
        S.split_part_int("id_33", "x", 0).alias("screen_width"),
        S.split_part_int("id_33", "x", 1).alias("screen_height"),
        S.after_separator("id_34", ":").alias("match_status"),
        S.text_after_first(F.lower("DeviceInfo"), "/").alias("device_version"),
    )


SPLIT_IDENTITY_FIELDS_SQL = r"""
SELECT TransactionID,
  regexp_replace(lower(coalesce(id_30, 'unknown_device')), '[^\p{L}]', '', 'g') AS os_name,
  regexp_replace(lower(coalesce(id_30, 'unknown_device')), '[^\p{Nd}]', '', 'g') AS os_version,
  regexp_replace(lower(coalesce(id_31, 'unknown_device')), '[^\p{L}]', '', 'g') AS browser_name,
  regexp_replace(lower(coalesce(id_31, 'unknown_device')), '[^\p{Nd}]', '', 'g') AS browser_version,
  CASE WHEN strpos(id_33, 'x') > 0 THEN TRY_CAST(split_part(id_33, 'x', 1) AS INTEGER) END AS screen_width,
  CASE WHEN strpos(id_33, 'x') > 0 THEN TRY_CAST(split_part(id_33, 'x', 2) AS INTEGER) END AS screen_height,
  CASE WHEN strpos(id_34, ':') > 0 THEN TRY_CAST(string_split(id_34, ':')[-1] AS INTEGER) END AS match_status,
  CASE WHEN strpos(lower(DeviceInfo), '/') > 0
       THEN substr(lower(DeviceInfo), strpos(lower(DeviceInfo), '/') + 1) END AS device_version
FROM card_identity
"""


def email_domain_features(spark: SparkSession, root: str) -> DataFrame:
    """Filled purchaser/recipient domains, an exact match flag and the domain prefixes."""
    fill = F.lit("email_not_provided")
    p = F.coalesce(F.col("P_emaildomain"), fill)
    r = F.coalesce(F.col("R_emaildomain"), fill)
    d = pooled_payments(spark, root).select(ID, p.alias("p"), r.alias("r"))
    return d.select(ID, "p", "r", ((F.col("p") == F.col("r")) & (F.col("p") != fill)).cast("int").alias("email_check"),
                    S.prefix_before("p", ".").alias("p_prefix"), S.prefix_before("r", ".").alias("r_prefix"))


EMAIL_DOMAIN_FEATURES_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
d AS (SELECT TransactionID, coalesce(P_emaildomain, 'email_not_provided') AS p,
             coalesce(R_emaildomain, 'email_not_provided') AS r FROM pooled)
SELECT TransactionID, p, r, CAST(p = r AND p <> 'email_not_provided' AS INTEGER) AS email_check,
       split_part(p, '.', 1) AS p_prefix, split_part(r, '.', 1) AS r_prefix
FROM d
"""


def device_brands(identity: DataFrame, min_count: int = 200) -> DataFrame:
    """``(TransactionID, device)``: the device brand, with rare brands as ``Others``."""
    d = identity.select(ID, S.canonical_device("DeviceInfo").alias("device"))
    return E.collapse_rare(d, "device", min_count)


def collapse_rare_devices(spark: SparkSession, root: str) -> DataFrame:
    """Device brand from DeviceInfo; brands seen fewer than 200 times become Others."""
    return device_brands(read_table(spark, root, "card_identity")).select(ID, "device")


def _device_case_sql() -> str:
    head = "split_part(coalesce(DeviceInfo, 'unknown_device'), '/', 1)"
    whens = "\n".join(f"    WHEN strpos({head}, '{needle}') > 0 THEN '{brand}'" for needle, brand in S.DEVICE_BRAND_RULES)
    return f"CASE\n{whens}\n    ELSE split_part(lower(coalesce(DeviceInfo, 'unknown_device')), '/', 1) END"


COLLAPSE_RARE_DEVICES_SQL = f"""
WITH d AS (SELECT TransactionID, {_device_case_sql()} AS device FROM card_identity),
n AS (SELECT device, count(*) AS n FROM d GROUP BY device)
SELECT d.TransactionID, CASE WHEN n.n < 200 THEN 'Others' ELSE d.device END AS device
FROM d JOIN n ON n.device = d.device
"""


# ---------------------------------------------------------------- keys and encodings

def holder_keys(df: DataFrame) -> DataFrame:
    """Add ``uid``, ``uid2``, ``uid3``: card and address parts joined with ``_`` (never NULL)."""
    return df.withColumns({
        "uid": S.composite_key("card1", "card2"),
        "uid2": S.composite_key("card1", "card2", "card3", "card5"),
        "uid3": S.composite_key("card1", "card2", "card3", "card5", "addr1", "addr2"),
    })


def card_holder_keys(spark: SparkSession, root: str) -> DataFrame:
    """Composite card-holder keys of every payment."""
    return holder_keys(pooled_payments(spark, root)).select(ID, "uid", "uid2", "uid3")


def _key_sql(*cols: str) -> str:
    return " || '_' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'nan')" for c in cols)


UID_SQL = _key_sql("card1", "card2")
UID2_SQL = _key_sql("card1", "card2", "card3", "card5")
UID3_SQL = _key_sql("card1", "card2", "card3", "card5", "addr1", "addr2")

CARD_HOLDER_KEYS_SQL = f"""
WITH pooled AS ({POOLED_SQL})
SELECT TransactionID, {UID_SQL} AS uid, {UID2_SQL} AS uid2, {UID3_SQL} AS uid3 FROM pooled
"""


INTERACTION_KEYS = {"card1_addr1": ("card1", "addr1"), "card1_email": ("card1", "P_emaildomain")}


def card_key_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Combined keys of card with billing address and with purchaser domain (parts
    joined by ``_``, a missing part read as ``nan``), each with a pooled zero-based code
    in code-point order of the key text: one row per payment and key.

    Codes come from a distributed dense rank, so even a vocabulary of millions of keys is
    never sorted in one task."""
    p = pooled_payments(spark, root)
    keys = p.select(ID, "split", *[S.composite_key(*parts).alias(name) for name, parts in INTERACTION_KEYS.items()])
    long = A.to_long(keys, [ID, "split"], list(INTERACTION_KEYS), as_text=True)
    vocab = average_rank(long.select("column", "value").distinct(), "value", "_fw_rank", ["column"], method="dense")
    codes = vocab.select("column", "value", (F.col("_fw_rank") - 1).cast("int").alias("code"))
    return long.join(codes, ["column", "value"]).select(ID, "split", "column", "value", "code")


CARD_KEY_INTERACTIONS_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
long AS (SELECT TransactionID, split, 'card1_addr1' AS "column", {_key_sql("card1", "addr1")} AS value FROM pooled
         UNION ALL
         SELECT TransactionID, split, 'card1_email' AS "column", {_key_sql("card1", "P_emaildomain")} AS value FROM pooled),
v AS (SELECT DISTINCT "column", value FROM long),
c AS (SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code FROM v)
SELECT l.TransactionID, l.split, l."column", l.value, c.code
FROM long l JOIN c ON c."column" = l."column" AND c.value = l.value
"""


def mask_unstable_card_values(spark: SparkSession, root: str) -> DataFrame:
    """card1 kept only when it occurs in both splits and at least three times overall."""
    out = E.mask_unstable(pooled_payments(spark, root).select(ID, "split", "card1"), "card1", "split", "card1_stable")
    return out.select(ID, "split", "card1_stable")


MASK_UNSTABLE_CARD_VALUES_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
s AS (SELECT card1 FROM pooled GROUP BY card1
      HAVING count(*) >= 3 AND bool_or(split = 'train') AND bool_or(split = 'test'))
SELECT p.TransactionID, p.split, s.card1 AS card1_stable
FROM pooled p LEFT JOIN s ON s.card1 = p.card1
"""


def label_encode_categoricals(spark: SparkSession, root: str) -> DataFrame:
    """Pooled, code-point sorted, zero-based codes of the string columns (NULL as 'nan')."""
    pooled = pooled_payments(spark, root).select(ID, *CATEGORICAL)
    vocab = E.label_vocabulary(pooled, CATEGORICAL)
    return E.label_encode_long(pooled, ID, CATEGORICAL, vocab)


def _long_text_sql(table: str, cols: list[str], extra: str = "") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {extra}'{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM {table}" for c in cols)


LABEL_ENCODE_CATEGORICALS_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
long AS ({_long_text_sql('pooled', CATEGORICAL, 'TransactionID, ')}),
v AS (SELECT "column", coalesce(value, 'nan') AS value FROM long GROUP BY ALL),
c AS (SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code FROM v)
SELECT l.TransactionID, l."column", c.code
FROM long l JOIN c ON c."column" = l."column" AND c.value = coalesce(l.value, 'nan')
"""


def frequency_encode_payments(spark: SparkSession, root: str) -> DataFrame:
    """Pooled counts of card1, addr1 and P_emaildomain values (NULL is a value)."""
    d = pooled_payments(spark, root).select(ID, "card1", "addr1", "P_emaildomain")
    out = E.frequency_encode(d, ["card1", "addr1", "P_emaildomain"], count_null=True)
    return out.select(ID, "card1_freq", "addr1_freq", "P_emaildomain_freq")


FREQUENCY_ENCODE_PAYMENTS_SQL = f"""
WITH pooled AS ({POOLED_SQL})
SELECT TransactionID,
  count(*) OVER (PARTITION BY card1) AS card1_freq,
  count(*) OVER (PARTITION BY addr1) AS addr1_freq,
  count(*) OVER (PARTITION BY P_emaildomain) AS P_emaildomain_freq
FROM pooled
"""


def payment_oof_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold fraud rate per card1 on train (folds by id mod 5), transferred to test
    as the mean of the fold encodings; unseen cards get the train rate."""
    train = train_payments(spark, root).select(ID, "card1", "isFraud").withColumn(
        "fold", F.pmod(F.col(ID), F.lit(FOLDS)).cast("int"))
    enc_train = E.oof_mean_encode(train, "card1", "isFraud", "fold", "enc", fallback="other_folds")
    enc_test = E.transfer_fold_encoding(train, test_payments(spark, root).select(ID, "card1"), "card1",
                                        "isFraud", "fold", list(range(FOLDS)), "enc")
    return (enc_train.select(ID, F.lit("train").alias("split"), "enc")
            .unionByName(enc_test.select(ID, F.lit("test").alias("split"), "enc")))


PAYMENT_OOF_TARGET_ENCODING_SQL = """
WITH tr AS (SELECT TransactionID, card1, CAST(isFraud AS DOUBLE) AS y, TransactionID % 5 AS fold FROM card_txn_train),
cf AS (SELECT card1, fold, sum(y) AS s, count(*) AS n FROM tr GROUP BY ALL),
c AS (SELECT card1, sum(s) AS s, sum(n) AS n FROM cf GROUP BY card1),
f AS (SELECT fold, sum(y) AS s, count(*) AS n FROM tr GROUP BY fold),
t AS (SELECT sum(y) AS s, count(*) AS n FROM tr),
folds AS (SELECT range AS fold FROM range(0, 5)),
te AS (
  SELECT c.card1, avg(CASE WHEN c.n - coalesce(cf.n, 0) > 0
                           THEN (c.s - coalesce(cf.s, 0)) / (c.n - coalesce(cf.n, 0)) END) AS enc
  FROM c CROSS JOIN folds LEFT JOIN cf ON cf.card1 = c.card1 AND cf.fold = folds.fold
  GROUP BY c.card1)
SELECT tr.TransactionID, 'train' AS split,
  CASE WHEN c.n - coalesce(cf.n, 0) > 0 THEN (c.s - coalesce(cf.s, 0)) / (c.n - coalesce(cf.n, 0))
       ELSE (t.s - f.s) / (t.n - f.n) END AS enc
FROM tr CROSS JOIN t JOIN f ON f.fold = tr.fold
LEFT JOIN c ON c.card1 = tr.card1 LEFT JOIN cf ON cf.card1 = tr.card1 AND cf.fold = tr.fold
UNION ALL
SELECT x.TransactionID, 'test' AS split, coalesce(te.enc, t.s / t.n) AS enc
FROM card_txn_test x CROSS JOIN t LEFT JOIN te ON te.card1 = x.card1
"""


def top_n_one_hot(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Long one-hot of P_emaildomain over the 49 most frequent train values plus Other."""
    vocab = E.top_n_vocabulary(train_payments(spark, root), "P_emaildomain", n)
    out = E.top_n_one_hot_value(pooled_payments(spark, root).select(ID, "P_emaildomain"), "P_emaildomain", vocab)
    return out.select(ID, "value")


TOP_N_ONE_HOT_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
v AS (SELECT P_emaildomain FROM card_txn_train WHERE P_emaildomain IS NOT NULL
      GROUP BY P_emaildomain ORDER BY count(*) DESC, P_emaildomain LIMIT 49)
SELECT p.TransactionID, coalesce(v.P_emaildomain, 'Other') AS value
FROM pooled p LEFT JOIN v ON v.P_emaildomain = p.P_emaildomain
"""


def standardize_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Amount and C1, logged when their train skew exceeds 1, z-scored with train stats."""
    out = E.standardize(pooled_payments(spark, root).select(ID, "split", "TransactionAmt", "C1"),
                        train_payments(spark, root), {"TransactionAmt": "amt_z", "C1": "c1_z"})
    return out.select(ID, "split", "amt_z", "c1_z")


def _standardize_sql(col: str) -> str:
    return f"""(SELECT
      CASE WHEN skewness({col}) > 1 THEN avg(ln(1 + {col})) ELSE avg({col}) END AS m,
      CASE WHEN skewness({col}) > 1 THEN stddev_samp(ln(1 + {col})) ELSE stddev_samp({col}) END AS s,
      coalesce(skewness({col}) > 1, false) AS lg FROM card_txn_train)"""


STANDARDIZE_AMOUNTS_SQL = f"""
WITH pooled AS ({POOLED_SQL}), a AS {_standardize_sql('TransactionAmt')}, c AS {_standardize_sql('C1')}
SELECT p.TransactionID, p.split,
  ((CASE WHEN a.lg THEN ln(1 + p.TransactionAmt) ELSE p.TransactionAmt END) - a.m) / (a.s + 1e-6) AS amt_z,
  ((CASE WHEN c.lg THEN ln(1 + p.C1) ELSE p.C1 END) - c.m) / (c.s + 1e-6) AS c1_z
FROM pooled p CROSS JOIN a CROSS JOIN c
"""


def minmax_scale_by_fold(spark: SparkSession, root: str) -> DataFrame:
    """Train amount scaled to [0, 1] within each id-mod-5 fold (0 for a constant fold)."""
    d = train_payments(spark, root).select(ID, "TransactionAmt").withColumn(
        "fold", F.pmod(F.col(ID), F.lit(FOLDS)).cast("int"))
    return E.minmax_scale(d, "TransactionAmt", "scaled", by=["fold"]).select(ID, "fold", "scaled")


MINMAX_SCALE_BY_FOLD_SQL = """
WITH d AS (SELECT TransactionID, TransactionAmt AS x, CAST(TransactionID % 5 AS INTEGER) AS fold FROM card_txn_train),
s AS (SELECT fold, min(x) AS lo, max(x) AS hi FROM d GROUP BY fold)
SELECT d.TransactionID, d.fold, CASE WHEN s.hi = s.lo THEN 0.0 ELSE (d.x - s.lo) / (s.hi - s.lo) END AS scaled
FROM d JOIN s ON s.fold = d.fold
"""


def map_match_flags(spark: SparkSession, root: str) -> DataFrame:
    """Long recode of M1..M9: T -> 1, F -> 0, and for M4 M0/M1/M2 -> 0/1/2; else NULL."""
    long = A.to_long(pooled_payments(spark, root).select(ID, *M_COLUMNS), [ID], M_COLUMNS, as_text=True)
    tf = S.map_values("value", {"T": 1, "F": 0})
    m4 = S.map_values("value", {"M0": 0, "M1": 1, "M2": 2})
    code = F.when(F.col("column") == "M4", m4).otherwise(tf).cast("int")
    return long.select(ID, "column", code.alias("code"))


MAP_MATCH_FLAGS_SQL = f"""
WITH pooled AS ({POOLED_SQL}), long AS ({_long_text_sql('pooled', M_COLUMNS, 'TransactionID, ')})
SELECT TransactionID, "column", CAST(CASE WHEN "column" = 'M4' THEN
    CASE value WHEN 'M0' THEN 0 WHEN 'M1' THEN 1 WHEN 'M2' THEN 2 END
  ELSE CASE value WHEN 'T' THEN 1 WHEN 'F' THEN 0 END END AS INTEGER) AS code
FROM long
"""


def missing_flags(spark: SparkSession, root: str) -> DataFrame:
    """Long 0/1 missing flags, over both splits, for every column with a NULL in train.

    The column set is derived by a semi-join against the train NULL profile, so no column
    list passes through the driver.
    """
    train = train_payments(spark, root)
    cols = [c for c in COMMON if c != ID]
    nulls = (A.to_long(train, [], cols, as_text=True).where(F.col("value").isNull())
             .select("column").distinct())
    long = A.to_long(pooled_payments(spark, root), [ID], cols, as_text=True)
    long = long.join(F.broadcast(nulls), "column", "left_semi")
    return long.select(ID, "column", F.col("value").isNull().cast("int").alias("missing"))


MISSING_FLAGS_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
tl AS ({_long_text_sql('card_txn_train', [c for c in COMMON if c != ID])}),
cols AS (SELECT DISTINCT "column" FROM tl WHERE value IS NULL),
pl AS ({_long_text_sql('pooled', [c for c in COMMON if c != ID], 'TransactionID, ')})
SELECT pl.TransactionID, pl."column", CAST(pl.value IS NULL AS INTEGER) AS missing
FROM pl JOIN cols ON cols."column" = pl."column"
"""


def row_stats_c_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per payment across C1..C14: NULL-skipping sum, NULL count and zero count."""
    d = pooled_payments(spark, root)
    return d.select(ID, S.row_sum(C_COLUMNS).alias("c_sum"), S.row_null_count(C_COLUMNS).alias("c_nulls"),
                    S.row_zero_count(C_COLUMNS).alias("c_zeros"))


ROW_STATS_C_COLUMNS_SQL = f"""
WITH pooled AS ({POOLED_SQL})
SELECT TransactionID,
  coalesce({' + '.join(f'coalesce({c}, 0)' for c in C_COLUMNS)}, 0) AS c_sum,
  CAST({' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in C_COLUMNS)} AS INTEGER) AS c_nulls,
  CAST({' + '.join(f'coalesce(CAST({c} = 0 AS INTEGER), 0)' for c in C_COLUMNS)} AS INTEGER) AS c_zeros
FROM pooled
"""


def card_email_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Count of each purchaser email domain seen with each card1 value."""
    return E.cooccurrence(pooled_payments(spark, root), "card1", "P_emaildomain")


CARD_EMAIL_COOCCURRENCE_SQL = f"""
WITH pooled AS ({POOLED_SQL})
SELECT card1, P_emaildomain, count(*) AS count FROM pooled
WHERE P_emaildomain IS NOT NULL GROUP BY card1, P_emaildomain
"""


def impute_distances(spark: SparkSession, root: str) -> DataFrame:
    """NULL dist1/dist2 filled with the exact train median, NULL D1 with the train mean."""
    train = train_payments(spark, root)
    med = A.exact_quantiles(A.to_long(train, [], ["dist1", "dist2"]), "value", [0.5], ["column"]).select("column", "q0")
    m1 = A.scalar(med.where(F.col("column") == "dist1"), F.first("q0"))
    m2 = A.scalar(med.where(F.col("column") == "dist2"), F.first("q0"))
    d1 = A.scalar(train, F.avg("D1"))
    p = pooled_payments(spark, root)
    return p.select(ID, F.coalesce("dist1", m1).alias("dist1"), F.coalesce("dist2", m2).alias("dist2"),
                    F.coalesce("D1", d1).alias("D1"))


IMPUTE_DISTANCES_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
s AS (SELECT median(dist1) AS med1, median(dist2) AS med2, avg(D1) AS mean_d1 FROM card_txn_train)
SELECT TransactionID, coalesce(dist1, s.med1) AS dist1, coalesce(dist2, s.med2) AS dist2, coalesce(D1, s.mean_d1) AS D1
FROM pooled CROSS JOIN s
"""


# ---------------------------------------------------------------- time and group features

def with_time_parts(df: DataFrame) -> DataFrame:
    ts = S.offset_to_time("TransactionDT", ORIGIN)
    d = df.withColumn("ts", ts)
    return d.withColumns(S.calendar_parts("ts", 2017))


def payment_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of each payment from seconds after the 2017-11-30 origin."""
    d = with_time_parts(pooled_payments(spark, root).select(ID, "split", "TransactionDT"))
    return d.select(ID, "split", "ts", *[F.col(c).cast("int").alias(c)
                                         for c in ("day_of_week", "hour", "day", "month", "year_month")])


PAYMENT_TIME_PARTS_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
t AS (SELECT TransactionID, split, TIMESTAMP '2017-11-30 00:00:00' + to_seconds(TransactionDT) AS ts FROM pooled)
SELECT TransactionID, split, ts, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(day(ts) AS INTEGER) AS day, CAST(month(ts) AS INTEGER) AS month,
       CAST((year(ts) - 2017) * 12 + month(ts) AS INTEGER) AS year_month
FROM t
"""


def payment_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std and max of amount per card1 and per uid3, pooled."""
    d = holder_keys(pooled_payments(spark, root).select(ID, "TransactionAmt", "card1", "card2", "card3",
                                                        "card5", "addr1", "addr2"))
    stats = ["cnt", "mean", "std", "max"]
    d = A.group_stats(d, ["card1"], "TransactionAmt", stats, "_card1")
    d = A.group_stats(d, ["uid3"], "TransactionAmt", stats, "_uid3")
    return d.select(ID, *[f"{s}_card1" for s in stats], *[f"{s}_uid3" for s in stats])


PAYMENT_GROUP_STATS_SQL = f"""
WITH pooled AS ({POOLED_SQL}), k AS (SELECT *, {UID3_SQL} AS uid3 FROM pooled)
SELECT TransactionID,
  count(*) OVER (PARTITION BY card1) AS cnt_card1, avg(TransactionAmt) OVER (PARTITION BY card1) AS mean_card1,
  stddev_samp(TransactionAmt) OVER (PARTITION BY card1) AS std_card1, max(TransactionAmt) OVER (PARTITION BY card1) AS max_card1,
  count(*) OVER (PARTITION BY uid3) AS cnt_uid3, avg(TransactionAmt) OVER (PARTITION BY uid3) AS mean_uid3,
  stddev_samp(TransactionAmt) OVER (PARTITION BY uid3) AS std_uid3, max(TransactionAmt) OVER (PARTITION BY uid3) AS max_uid3
FROM k
"""


def payment_group_moments(spark: SparkSession, root: str) -> DataFrame:
    """Skew and excess kurtosis of amount per card1, biased and bias-corrected."""
    return A.group_moments(pooled_payments(spark, root).select("card1", "TransactionAmt"), ["card1"], "TransactionAmt")


PAYMENT_GROUP_MOMENTS_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
x AS (SELECT card1, TransactionAmt AS v FROM pooled WHERE TransactionAmt IS NOT NULL),
m AS (SELECT card1, count(*) AS n, avg(v) AS mu FROM x GROUP BY card1),
c AS (SELECT x.card1, avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3, avg(power(v - mu, 4)) AS m4
      FROM x JOIN m ON m.card1 = x.card1 GROUP BY x.card1),
g AS (SELECT m.card1, m.n, CASE WHEN c.m2 > 0 THEN c.m3 / power(c.m2, 1.5) END AS g1,
             CASE WHEN c.m2 > 0 THEN c.m4 / (c.m2 * c.m2) - 3 END AS g2
      FROM m JOIN c ON c.card1 = m.card1)
SELECT card1, n, g1 AS skew_biased,
  CASE WHEN n > 2 THEN g1 * sqrt(n * (n - 1)) / (n - 2) END AS skew_corrected,
  g2 AS kurt_biased,
  CASE WHEN n > 3 THEN ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurt_corrected
FROM g
"""


def payment_group_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Linearly interpolated quartiles and IQR of amount per holder key uid."""
    d = holder_keys(pooled_payments(spark, root).select("TransactionAmt", "card1", "card2", "card3", "card5",
                                                        "addr1", "addr2"))
    q = A.exact_quantiles(d.select("uid", "TransactionAmt"), "TransactionAmt", [0.25, 0.5, 0.75], ["uid"],
                          few_groups=False)
    return q.select("uid", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"),
                    (F.col("q2") - F.col("q0")).alias("iqr"))


PAYMENT_GROUP_QUARTILES_SQL = f"""
WITH pooled AS ({POOLED_SQL}), k AS (SELECT {UID_SQL} AS uid, TransactionAmt FROM pooled),
q AS (SELECT uid, quantile_cont(TransactionAmt, 0.25) AS q25, quantile_cont(TransactionAmt, 0.5) AS q50,
             quantile_cont(TransactionAmt, 0.75) AS q75 FROM k GROUP BY uid)
SELECT uid, q25, q50, q75, q75 - q25 AS iqr FROM q
"""


def amount_relative_to_card(spark: SparkSession, root: str) -> DataFrame:
    """Amount minus, over, and over the sample std of, its card1 group's amounts."""
    d = A.relative_to_group(pooled_payments(spark, root).select(ID, "card1", "TransactionAmt"),
                            ["card1"], "TransactionAmt")
    return d.select(ID, "diff_mean", "ratio_mean", "ratio_std")


AMOUNT_RELATIVE_TO_CARD_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
g AS (SELECT TransactionID, TransactionAmt AS x, avg(TransactionAmt) OVER (PARTITION BY card1) AS m,
             stddev_samp(TransactionAmt) OVER (PARTITION BY card1) AS s FROM pooled)
SELECT TransactionID, x - m AS diff_mean, CASE WHEN m <> 0 THEN x / m END AS ratio_mean,
       CASE WHEN s <> 0 THEN x / s END AS ratio_std
FROM g
"""


def payment_neighbour_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next amount of the same uid (train before test, then time, then id)."""
    d = holder_keys(pooled_payments(spark, root).select("split", ID, "TransactionDT", "TransactionAmt", "card1", "card2", "card3", "card5", "addr1", "addr2"))
    # Train lies before test, whatever the times say: 2**40 seconds are more than any time.
    d = d.withColumn("_when", F.col("TransactionDT") + F.when(F.col("split") == "train", 0).otherwise(2**40))
    out = P.neighbour_deltas(d, ["uid"], ["_when", ID], "TransactionAmt", range_by="_when")
    return out.select(ID, "prev_amt", "next_amt", "diff_prev", "diff_next")


PAYMENT_NEIGHBOUR_DELTAS_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
k AS (SELECT TransactionID, TransactionAmt AS x, {UID_SQL} AS uid,
             CASE WHEN split = 'train' THEN 0 ELSE 1 END AS so, TransactionDT FROM pooled),
w AS (SELECT TransactionID, x,
        lag(x) OVER (PARTITION BY uid ORDER BY so, TransactionDT, TransactionID) AS prev_amt,
        lead(x) OVER (PARTITION BY uid ORDER BY so, TransactionDT, TransactionID) AS next_amt FROM k)
SELECT TransactionID, prev_amt, next_amt, x - prev_amt AS diff_prev, x - next_amt AS diff_next FROM w
"""


def card_period_share(spark: SparkSession, root: str) -> DataFrame:
    """Payments per calendar day and each card1's share of that day's payments."""
    d = pooled_payments(spark, root).select(ID, "card1", "TransactionDT")
    out = E.period_share(d, "card1", F.to_date(S.offset_to_time("TransactionDT", ORIGIN)))
    return out.select(ID, "day_rows", "card_rows", "share")


CARD_PERIOD_SHARE_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
d AS (SELECT TransactionID, card1, CAST(TIMESTAMP '2017-11-30' + to_seconds(TransactionDT) AS DATE) AS day FROM pooled)
SELECT TransactionID, count(*) OVER (PARTITION BY day) AS day_rows, count(*) OVER (PARTITION BY day, card1) AS card_rows,
       (count(*) OVER (PARTITION BY day, card1)) / (count(*) OVER (PARTITION BY day)) AS share
FROM d
"""


def class_mean_distance(spark: SparkSession, root: str) -> DataFrame:
    """Absolute distance of each amount from the train mean amount of each class."""
    train = train_payments(spark, root)
    m0 = A.scalar(train.where(F.col("isFraud") == 0), F.avg("TransactionAmt"))
    m1 = A.scalar(train.where(F.col("isFraud") == 1), F.avg("TransactionAmt"))
    p = pooled_payments(spark, root)
    return p.select(ID, F.abs(F.col("TransactionAmt") - m0).alias("diff_not_fraud"),
                    F.abs(F.col("TransactionAmt") - m1).alias("diff_fraud"))


CLASS_MEAN_DISTANCE_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
m AS (SELECT avg(CASE WHEN isFraud = 0 THEN TransactionAmt END) AS mean_not_fraud,
             avg(CASE WHEN isFraud = 1 THEN TransactionAmt END) AS mean_fraud FROM card_txn_train)
SELECT TransactionID, abs(TransactionAmt - mean_not_fraud) AS diff_not_fraud, abs(TransactionAmt - mean_fraud) AS diff_fraud
FROM pooled CROSS JOIN m
"""


def knn_class_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per train payment and class (0, 1): sums of the 1, 2 and 3 smallest Euclidean
    distances on C1..C4 (NULL as 0, min-max scaled over train; a constant column scales
    to 0) to train payments of that class in other id-mod-5 folds."""
    cols = C_COLUMNS[:4]
    train = train_payments(spark, root).select(ID, "isFraud", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])
    # One row of bounds; the scaled columns are then plain projections.
    b = train.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    scaled = train.select(ID, "isFraud", *[
        (F.lit(0.0) if b[f"hi_{c}"] == b[f"lo_{c}"]
         else (F.col(c) - F.lit(b[f"lo_{c}"])) / F.lit(b[f"hi_{c}"] - b[f"lo_{c}"])).alias(c)
        for c in cols])
    scaled = scaled.withColumn("fold", F.pmod(F.col(ID), F.lit(FOLDS)).cast("int"))
    return N.class_distance_sums(scaled, ID, cols, "isFraud", "fold", classes=[0, 1], k=3)


# Brute force over all out-of-fold pairs: a statement of the result for small tables.
KNN_CLASS_DISTANCE_SQL = """
WITH t AS (SELECT TransactionID, isFraud, CAST(TransactionID % 5 AS INTEGER) AS fold,
                  coalesce(C1, 0) AS c1, coalesce(C2, 0) AS c2, coalesce(C3, 0) AS c3, coalesce(C4, 0) AS c4
           FROM card_txn_train),
b AS (SELECT min(c1) l1, max(c1) h1, min(c2) l2, max(c2) h2, min(c3) l3, max(c3) h3, min(c4) l4, max(c4) h4 FROM t),
s AS (SELECT TransactionID, isFraud, fold,
             CASE WHEN h1 = l1 THEN 0.0 ELSE (c1 - l1) / (h1 - l1) END AS x1,
             CASE WHEN h2 = l2 THEN 0.0 ELSE (c2 - l2) / (h2 - l2) END AS x2,
             CASE WHEN h3 = l3 THEN 0.0 ELSE (c3 - l3) / (h3 - l3) END AS x3,
             CASE WHEN h4 = l4 THEN 0.0 ELSE (c4 - l4) / (h4 - l4) END AS x4
      FROM t CROSS JOIN b),
p AS (SELECT a.TransactionID, o.isFraud AS cls,
             sqrt((a.x1 - o.x1) ^ 2 + (a.x2 - o.x2) ^ 2 + (a.x3 - o.x3) ^ 2 + (a.x4 - o.x4) ^ 2) AS d
      FROM s a JOIN s o ON a.fold <> o.fold),
r AS (SELECT *, row_number() OVER (PARTITION BY TransactionID, cls ORDER BY d) AS j FROM p),
c AS (SELECT TransactionID, cls, j, sum(d) OVER (PARTITION BY TransactionID, cls ORDER BY j) AS cum FROM r WHERE j <= 3)
SELECT s.TransactionID,
  max(CASE WHEN cls = 0 AND j = 1 THEN cum END) AS d_0_1, max(CASE WHEN cls = 0 AND j = 2 THEN cum END) AS d_0_2,
  max(CASE WHEN cls = 0 AND j = 3 THEN cum END) AS d_0_3, max(CASE WHEN cls = 1 AND j = 1 THEN cum END) AS d_1_1,
  max(CASE WHEN cls = 1 AND j = 2 THEN cum END) AS d_1_2, max(CASE WHEN cls = 1 AND j = 3 THEN cum END) AS d_1_3
FROM s LEFT JOIN c ON c.TransactionID = s.TransactionID
GROUP BY s.TransactionID
"""


def amount_ecdf_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Empirical CDF of payment amount in train and in test at each distinct amount: the
    two curves whose largest gap is the drift statistic."""
    return A.ecdf(pooled_payments(spark, root).select("split", "TransactionAmt"), "TransactionAmt", ["split"])


AMOUNT_ECDF_BY_SPLIT_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
c AS (SELECT split, TransactionAmt, count(*) AS count FROM pooled WHERE TransactionAmt IS NOT NULL
      GROUP BY split, TransactionAmt)
SELECT split, TransactionAmt, count,
  sum(count) OVER (PARTITION BY split ORDER BY TransactionAmt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    / sum(count) OVER (PARTITION BY split) AS ecdf
FROM c
"""


def card_split_overlap(spark: SparkSession, root: str) -> DataFrame:
    """card1 values present in both splits, with row counts per split (a leakage check)."""
    p = pooled_payments(spark, root)
    g = p.groupBy("card1").agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                               F.count_if(F.col("split") == "test").alias("test_rows"))
    return g.where((F.col("train_rows") > 0) & (F.col("test_rows") > 0) & F.col("card1").isNotNull())


CARD_SPLIT_OVERLAP_SQL = """
WITH a AS (SELECT card1, count(*) AS train_rows FROM card_txn_train GROUP BY card1),
b AS (SELECT card1, count(*) AS test_rows FROM card_txn_test GROUP BY card1)
SELECT a.card1, a.train_rows, b.test_rows FROM a JOIN b ON a.card1 = b.card1
"""


def amount_seen_in_other_split(spark: SparkSession, root: str) -> DataFrame:
    """1 when the payment's exact amount also occurs in the other split."""
    d = pooled_payments(spark, root).select(ID, "split", "TransactionAmt")
    out = seen_in_other_split(d.where(F.col("TransactionAmt").isNotNull()), "TransactionAmt", "split", "seen")
    nulls = d.where(F.col("TransactionAmt").isNull()).withColumn("seen", F.lit(0))
    return out.unionByName(nulls).select(ID, "split", "seen")


AMOUNT_SEEN_IN_OTHER_SPLIT_SQL = f"""
WITH pooled AS ({POOLED_SQL})
SELECT p.TransactionID, p.split,
  CAST(EXISTS (SELECT 1 FROM pooled o WHERE o.TransactionAmt = p.TransactionAmt AND o.split <> p.split) AS INTEGER) AS seen
FROM pooled p
"""


# ---------------------------------------------------------------- screening and drift

def _split_profile(pooled: DataFrame, cols: list[str]) -> DataFrame:
    long = A.to_long(pooled, ["split"], cols, as_text=True)
    vc = long.groupBy("split", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    return vc.groupBy("split", "column").agg(
        F.count(F.when(F.col("value").isNotNull(), F.lit(1))).alias("distinct"),
        (F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias("null_share"),
        (F.max("n") / F.sum("n")).alias("top_share"))


def screen_sparse_columns(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Columns to drop: in either split at most one distinct value, over 90% NULL, or one
    value (NULL included) in over 90% of rows."""
    cols = [c for c in COMMON if c != ID]
    prof = _split_profile(pooled_payments(spark, root), cols)
    g = prof.groupBy("column").agg(F.max("null_share").alias("max_null_share"),
                                   F.max("top_share").alias("max_top_share"),
                                   F.min("distinct").cast("long").alias("min_distinct"))
    drop = (F.col("min_distinct") <= 1) | (F.col("max_null_share") > threshold) | (F.col("max_top_share") > threshold)
    return g.select("column", "max_null_share", "max_top_share", "min_distinct", drop.alias("drop"))


SCREEN_SPARSE_COLUMNS_SQL = f"""
WITH pooled AS ({POOLED_SQL}),
long AS ({_long_text_sql('pooled', [c for c in COMMON if c != ID], 'split, ')}),
vc AS (SELECT split, "column", value, count(*) AS n FROM long GROUP BY ALL),
s AS (SELECT split, "column", count(value) AS distinct_n,
             sum(CASE WHEN value IS NULL THEN n ELSE 0 END) / sum(n) AS null_share, max(n) / sum(n) AS top_share
      FROM vc GROUP BY split, "column"),
g AS (SELECT "column", max(null_share) AS max_null_share, max(top_share) AS max_top_share,
             CAST(min(distinct_n) AS BIGINT) AS min_distinct FROM s GROUP BY "column")
SELECT "column", max_null_share, max_top_share, min_distinct,
       (min_distinct <= 1 OR max_null_share > 0.9 OR max_top_share > 0.9) AS "drop"
FROM g
"""

KS_COLUMNS = [c for c in NUMERIC_TEST if c in NUMERIC_TRAIN and c not in (ID, "TransactionDT")]


def ks_drift_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Two-sample KS statistic and asymptotic p-value of each numeric column, train vs test."""
    long = A.to_long(pooled_payments(spark, root).withColumn("_is_train", F.col("split") == "train"),
                     ["_is_train"], KS_COLUMNS)
    cols = spark.createDataFrame([(c,) for c in KS_COLUMNS], "column string")
    return cols.join(M.ks_two_sample(long, "column", "value", "_is_train"), "column", "left")


def _ks_sql() -> str:
    long = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value, split = 'train' AS a FROM pooled WHERE {c} IS NOT NULL"
        for c in KS_COLUMNS)
    series = "list_sum(list_transform(range(1, 101), lambda k: CAST(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END AS DOUBLE) * exp(-2.0 * k * k * l.lam * l.lam)))"
    return f"""
WITH pooled AS ({POOLED_SQL}), long AS ({long}),
vc AS (SELECT "column", value, sum(CAST(a AS INTEGER)) AS ca, sum(1 - CAST(a AS INTEGER)) AS cb FROM long GROUP BY ALL),
cum AS (SELECT "column", value,
          sum(ca) OVER (PARTITION BY "column" ORDER BY value) AS ra, sum(cb) OVER (PARTITION BY "column" ORDER BY value) AS rb,
          sum(ca) OVER (PARTITION BY "column") AS na, sum(cb) OVER (PARTITION BY "column") AS nb FROM vc),
st AS (SELECT "column", max(abs(ra / na - rb / nb)) AS statistic, max(na) AS na, max(nb) AS nb FROM cum GROUP BY "column"),
l AS (SELECT "column", statistic, na, nb, statistic * sqrt(na * nb / (na + nb)) AS lam FROM st)
SELECT c."column",
  CASE WHEN l.na > 0 AND l.nb > 0 THEN l.statistic END AS statistic,
  CASE WHEN l.na > 0 AND l.nb > 0 THEN
    CASE WHEN l.lam < 0.2 THEN 1.0 ELSE least(greatest(2 * {series}, 0.0), 1.0) END END AS p_value
FROM (SELECT unnest({KS_COLUMNS!r}) AS "column") c LEFT JOIN l ON l."column" = c."column"
"""


KS_DRIFT_TRAIN_TEST_SQL = _ks_sql()


def ks_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return ks_drift_train_test(spark, root)


CORR_COLUMNS = [*C_COLUMNS, *D_COLUMNS]


def correlated_feature_pairs(spark: SparkSession, root: str, threshold: float = 0.85) -> DataFrame:
    """Pairs of C and D columns with Pearson r >= 0.85 under both mean and exact-median
    imputation (negative correlation never qualifies; constant columns give no pair).

    Each imputed matrix goes through one distributed covariance pass
    (``pyspark.ml.stat.Correlation``); only the fill values and the 29 x 29 result reach
    the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    train = train_payments(spark, root).select(*CORR_COLUMNS)
    med = A.exact_quantiles(A.to_long(train, [], CORR_COLUMNS), "value", [0.5], ["column"]).select("column", "q0")
    # One fill value per column (29 numbers each), read once rather than as 58 subqueries.
    mean_row = train.agg(*[F.avg(c).alias(c) for c in CORR_COLUMNS]).first()
    med_rows = {r["column"]: r["q0"] for r in med.collect()}
    means = {c: F.lit(mean_row[c]).cast("double") for c in CORR_COLUMNS}
    medians = {c: F.lit(med_rows.get(c)).cast("double") for c in CORR_COLUMNS}
    matrices = {}
    for name, fill in (("r_mean", means), ("r_median", medians)):
        filled = train.select(*[F.coalesce(F.col(c), fill[c]).alias(c) for c in CORR_COLUMNS])
        vec = VectorAssembler(inputCols=CORR_COLUMNS, outputCol="v", handleInvalid="keep").transform(filled)
        matrices[name] = Correlation.corr(vec, "v", "pearson").collect()[0][0].toArray()
    rows = []
    for i, a in enumerate(CORR_COLUMNS):
        for j in range(i + 1, len(CORR_COLUMNS)):
            rm, rd = float(matrices["r_mean"][i, j]), float(matrices["r_median"][i, j])
            if rm == rm and rd == rd and rm >= threshold and rd >= threshold:
                rows.append((a, CORR_COLUMNS[j], rm, rd))
    return spark.createDataFrame(rows, "a string, b string, r_mean double, r_median double")


def _corr_sql() -> str:
    pairs = [(a, b) for i, a in enumerate(CORR_COLUMNS) for b in CORR_COLUMNS[i + 1:]]
    stats = ", ".join(f"avg({c}) AS mean_{c}, median({c}) AS med_{c}" for c in CORR_COLUMNS)
    filled = ", ".join(f"coalesce({c}, mean_{c}) AS m_{c}, coalesce({c}, med_{c}) AS d_{c}" for c in CORR_COLUMNS)
    rows = "\nUNION ALL\n".join(
        f"SELECT '{a}' AS a, '{b}' AS b, corr(m_{a}, m_{b}) AS r_mean, corr(d_{a}, d_{b}) AS r_median FROM f"
        for a, b in pairs)
    return f"""
WITH s AS (SELECT {stats} FROM card_txn_train),
f AS (SELECT {filled} FROM card_txn_train CROSS JOIN s),
r AS ({rows})
SELECT a, b, r_mean, r_median FROM r
WHERE r_mean >= 0.85 AND r_median >= 0.85 AND NOT isnan(r_mean) AND NOT isnan(r_median)
"""


CORRELATED_FEATURE_PAIRS_SQL = _corr_sql()


def downcast_payment_columns(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Narrowest type of each numeric column per split; writes the typed snapshots."""
    out_dir = out_dir or run_dir(spark, "downcast_payment_columns")
    plans = []
    for split, df, cols in (("train", train_payments(spark, root), NUMERIC_TRAIN),
                            ("test", test_payments(spark, root), NUMERIC_TEST)):
        plan = CL.downcast_plan(df, cols).withColumn("split", F.lit(split))
        plan_path = join_path(out_dir, "plan", split)
        save_stage(plan, plan_path)
        plan = spark.read.parquet(plan_path)
        types = {r["column"]: r["type"] for r in plan.select("column", "type").collect()}
        save_stage(CL.apply_downcast(df, types), join_path(out_dir, "snapshot", split))
        plans.append(plan)
    return plans[0].unionByName(plans[1]).select("split", "column", "min", "max", "type")


def _downcast_sql() -> str:
    def one(split, table, cols):
        rows = []
        for c in cols:
            rows.append(f"SELECT '{split}' AS split, '{c}' AS \"column\", min(CAST({c} AS DOUBLE)) AS min, "
                        f"max(CAST({c} AS DOUBLE)) AS max, coalesce(bool_and(CAST({c} AS DOUBLE) = floor(CAST({c} AS DOUBLE))), true) AS whole FROM {table}")
        return "\nUNION ALL\n".join(rows)
    body = one("train", "card_txn_train", NUMERIC_TRAIN) + "\nUNION ALL\n" + one("test", "card_txn_test", NUMERIC_TEST)
    cases = "\n".join(
        f"    WHEN whole AND (min IS NULL OR (min > {float(lo)} AND max < {float(hi)})) THEN '{name}'"
        for name, lo, hi in CL.INTEGER_TYPES)
    return f"""
WITH r AS ({body})
SELECT split, "column", min, max, CASE
{cases}
    WHEN min > -{CL.FLOAT32_MAX!r} AND max < {CL.FLOAT32_MAX!r} THEN 'FLOAT' ELSE 'DOUBLE' END AS type
FROM r
"""


DOWNCAST_PAYMENT_COLUMNS_SQL = _downcast_sql()


def drop_zero_columns(spark: SparkSession, root: str) -> DataFrame:
    """Numeric train columns (except the id) with their total and whether it is zero."""
    cols = [c for c in NUMERIC_TRAIN if c != ID]
    long = A.to_long(train_payments(spark, root), [], cols)
    g = long.groupBy("column").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"))
    return g.select("column", "total", (F.col("total") == 0).alias("zero"))


DROP_ZERO_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", coalesce(sum(CAST({c} AS DOUBLE)), 0) AS total, "
    f"coalesce(sum(CAST({c} AS DOUBLE)), 0) = 0 AS zero FROM card_txn_train"
    for c in NUMERIC_TRAIN if c != ID)


# ---------------------------------------------------------------- reports

def class_balance_report(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows and of total amount per fraud class in train."""
    return A.class_balance(train_payments(spark, root), "isFraud", "TransactionAmt")


CLASS_BALANCE_REPORT_SQL = """
SELECT isFraud, count(*) AS rows, count(*) / (SELECT count(*) FROM card_txn_train) AS row_share,
       sum(TransactionAmt) AS amount, sum(TransactionAmt) / (SELECT sum(TransactionAmt) FROM card_txn_train) AS amount_share
FROM card_txn_train GROUP BY isFraud
"""


def fraud_rate_by_value(spark: SparkSession, root: str) -> DataFrame:
    """Row-normalised fraud crosstab by ProductCD in percent, with amount percent."""
    return A.target_rate(train_payments(spark, root), "ProductCD", "isFraud", "TransactionAmt")


FRAUD_RATE_BY_VALUE_SQL = """
SELECT ProductCD, isFraud, count(*) AS rows,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY ProductCD) AS pct,
  100.0 * sum(TransactionAmt) / (SELECT sum(TransactionAmt) FROM card_txn_train) AS amount_pct
FROM card_txn_train GROUP BY ProductCD, isFraud
"""


def sigma_outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Amounts below, above and inside mean +- 3 population std."""
    return A.sigma_outliers(train_payments(spark, root), "TransactionAmt", 3.0)


SIGMA_OUTLIER_COUNTS_SQL = """
WITH x AS (SELECT TransactionAmt AS v FROM card_txn_train WHERE TransactionAmt IS NOT NULL),
s AS (SELECT avg(v) AS mean, stddev_pop(v) AS std, count(*) AS n FROM x),
c AS (SELECT count(*) FILTER (WHERE v < mean - 3 * std) AS lower, count(*) FILTER (WHERE v > mean + 3 * std) AS upper,
             count(*) FILTER (WHERE v > mean - 3 * std AND v < mean + 3 * std) AS inside FROM x CROSS JOIN s)
SELECT mean, std, lower, upper, inside, (lower + upper) / n AS outlier_share_of_all,
       CASE WHEN inside > 0 THEN (lower + upper) / inside END AS outlier_share_of_inside
FROM s CROSS JOIN c
"""


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-column profile of the identity table."""
    return A.column_profile(read_table(spark, root, "card_identity"), ID)


def _profile_sql() -> str:
    types = {f.name: f.dataType.simpleString() for f in SCHEMAS["card_identity"].fields}
    parts = []
    for c in IDENTITY_COLUMNS:
        parts.append(f"""SELECT '{c}' AS "column", '{types[c]}' AS type, count(*) - count({c}) AS missing,
  count(DISTINCT {c}) AS distinct_n,
  (SELECT list(CAST({c} AS VARCHAR) ORDER BY TransactionID) FROM (SELECT * FROM card_identity ORDER BY TransactionID LIMIT 3)) AS first_values,
  (SELECT coalesce(round(-sum(p * log2(p)), 2), 0.0) FROM (SELECT count(*) / sum(count(*)) OVER () AS p
     FROM card_identity WHERE {c} IS NOT NULL GROUP BY {c})) AS entropy
FROM card_identity""")
    return "SELECT \"column\", type, missing, distinct_n AS \"distinct\", first_values, entropy FROM (\n" + \
        "\nUNION ALL\n".join(parts) + "\n)"


COLUMN_PROFILE_SQL = _profile_sql()


def device_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each exact DeviceInfo value, NULL included."""
    ident = read_table(spark, root, "card_identity")
    vc = A.value_counts(ident, ["DeviceInfo"]).select(F.col("value").alias("DeviceInfo"), "count", "share")
    return vc


DEVICE_VALUE_COUNTS_SQL = """
SELECT DeviceInfo, count(*) AS count, count(*) / (SELECT count(*) FROM card_identity) AS share
FROM card_identity GROUP BY DeviceInfo
"""


def describe_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of amount and C1 per fraud class."""
    return A.describe(train_payments(spark, root), ["TransactionAmt", "C1"], ["isFraud"])


DESCRIBE_BY_CLASS_SQL = """
WITH long AS (SELECT isFraud, 'TransactionAmt' AS "column", TransactionAmt AS v FROM card_txn_train
              UNION ALL SELECT isFraud, 'C1' AS "column", C1 AS v FROM card_txn_train)
SELECT isFraud, "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY isFraud, "column"
"""


def amount_histogram_by_class(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of log10(amount + 1) per fraud class, empty bins included."""
    return A.histogram(train_payments(spark, root), F.log10(F.col("TransactionAmt") + 1), bins, "isFraud")


AMOUNT_HISTOGRAM_BY_CLASS_SQL = """
WITH x AS (SELECT isFraud, log10(TransactionAmt + 1) AS v FROM card_txn_train WHERE TransactionAmt IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM x),
b AS (SELECT isFraud, CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((v - lo) / (hi - lo) * 20.0), 19) END AS INTEGER) AS bin
      FROM x CROSS JOIN s),
c AS (SELECT isFraud, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT DISTINCT isFraud, CAST(range AS INTEGER) AS bin FROM x CROSS JOIN range(0, 20))
SELECT g.isFraud, g.bin, lo + g.bin * ((hi - lo) / 20.0) AS lo, lo + (g.bin + 1) * ((hi - lo) / 20.0) AS hi,
       coalesce(c.n, 0) AS count
FROM g CROSS JOIN s LEFT JOIN c ON c.isFraud = g.isFraud AND c.bin = g.bin
"""


def box_stats_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of amount per product and class."""
    return A.box_stats(train_payments(spark, root).select("ProductCD", "isFraud", "TransactionAmt"),
                       "TransactionAmt", ["ProductCD", "isFraud"])


BOX_STATS_BY_PRODUCT_SQL = """
WITH x AS (SELECT ProductCD, isFraud, TransactionAmt AS v FROM card_txn_train WHERE TransactionAmt IS NOT NULL),
q AS (SELECT ProductCD, isFraud, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM x GROUP BY ALL)
SELECT q.ProductCD, q.isFraud, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lo_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS hi_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN x ON x.ProductCD IS NOT DISTINCT FROM q.ProductCD AND x.isFraud = q.isFraud
GROUP BY q.ProductCD, q.isFraud, q1, median, q3
"""


# ---------------------------------------------------------------- folds and metrics

def stratified_fold_assignment(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Five seeded folds over train payments with equal fraud share per fold."""
    out = V.stratified_kfold(train_payments(spark, root).select(ID, "isFraud"), ID, "isFraud", FOLDS, seed)
    return out.select(ID, "fold")


def time_series_folds(spark: SparkSession, root: str) -> DataFrame:
    """Expanding-window folds over train payments in (TransactionDT, TransactionID) order."""
    return V.time_series_folds(train_payments(spark, root), ["TransactionDT", ID], "TransactionDT", ID, FOLDS)


TIME_SERIES_FOLDS_SQL = """
WITH o AS (SELECT TransactionID, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS pos,
                  count(*) OVER () // 6 AS b FROM card_txn_train),
f AS (SELECT CAST(range AS INTEGER) AS fold FROM range(0, 5))
SELECT f.fold, o.TransactionID, CASE WHEN o.pos < (f.fold + 1) * o.b THEN 'train' ELSE 'valid' END AS role
FROM o CROSS JOIN f WHERE o.b > 0 AND o.pos < (f.fold + 2) * o.b
"""


def ordered_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """First 80% of train payments in time order are train, the rest validation."""
    return V.ordered_holdout(train_payments(spark, root).select(ID, "TransactionDT"), ["TransactionDT", ID],
                             "TransactionDT").select(ID, "role")


ORDERED_HOLDOUT_SPLIT_SQL = """
SELECT TransactionID, CASE WHEN row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1
                            < (count(*) OVER ()) * 4 // 5 THEN 'train' ELSE 'valid' END AS role
FROM card_txn_train
"""


def amount_auc_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the amount as a fraud score, per product and overall ('ALL')."""
    t = train_payments(spark, root).select("ProductCD", "isFraud", "TransactionAmt")
    both = t.unionByName(t.withColumn("ProductCD", F.lit("ALL")))
    return M.roc_auc(both, "isFraud", "TransactionAmt", ["ProductCD"])


AMOUNT_AUC_BY_PRODUCT_SQL = """
WITH t AS (SELECT ProductCD, isFraud, TransactionAmt FROM card_txn_train
           UNION ALL SELECT 'ALL', isFraud, TransactionAmt FROM card_txn_train),
v AS (SELECT ProductCD, TransactionAmt AS s, count(*) FILTER (WHERE isFraud = 1) AS pos,
             count(*) FILTER (WHERE isFraud = 0) AS neg FROM t GROUP BY ALL),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY ProductCD ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM v),
a AS (SELECT ProductCD, sum(pos) AS positives, sum(neg) AS negatives, sum(pos * (below + neg / 2.0)) AS num FROM c GROUP BY ProductCD)
SELECT ProductCD, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN num / (positives * negatives) END AS auc
FROM a
"""


def fraud_binary_losses(spark: SparkSession, root: str) -> DataFrame:
    """Log loss and focal loss of the constant train fraud rate, per product and overall."""
    t = train_payments(spark, root).select("ProductCD", "isFraud")
    p = A.scalar(t, F.avg(F.col("isFraud").cast("double")))
    both = t.unionByName(t.withColumn("ProductCD", F.lit("ALL")))
    return M.binary_losses(both, "isFraud", p, ["ProductCD"])


FRAUD_BINARY_LOSSES_SQL = """
WITH t AS (SELECT ProductCD, isFraud FROM card_txn_train UNION ALL SELECT 'ALL', isFraud FROM card_txn_train),
p AS (SELECT avg(isFraud) AS p FROM card_txn_train)
SELECT ProductCD,
  avg(-(isFraud * ln(p + 1e-7) + (1 - isFraud) * ln(1 - p + 1e-7))) AS log_loss,
  avg(CASE WHEN isFraud = 1 THEN -0.25 * power(1 - p, 2) * ln(p + 1e-7)
           ELSE -0.75 * power(p, 2) * ln(1 - p + 1e-7) END) AS focal
FROM t CROSS JOIN p GROUP BY ProductCD
"""


def stand_in_scores(test: DataFrame) -> DataFrame:
    """Two fixed scores per test payment: amount over its maximum, and C1 (NULL as 0)
    over its maximum (0 when the maximum is 0)."""
    c1 = F.coalesce(F.col("C1"), F.lit(0.0))
    max_amt = A.scalar(test, F.max("TransactionAmt"))
    max_c1 = A.scalar(test, F.max(c1))
    return test.select(ID, (F.col("TransactionAmt") / max_amt).alias("s1"),
                       F.when(max_c1 == 0, F.lit(0.0)).otherwise(c1 / max_c1).alias("s2"))


SCORES_SQL = """
SELECT TransactionID, TransactionAmt / (SELECT max(TransactionAmt) FROM card_txn_test) AS s1,
  CASE WHEN (SELECT max(coalesce(C1, 0)) FROM card_txn_test) = 0 THEN 0.0
       ELSE coalesce(C1, 0) / (SELECT max(coalesce(C1, 0)) FROM card_txn_test) END AS s2
FROM card_txn_test
"""


def blend_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Arithmetic and geometric mean of the two stand-in scores per test payment."""
    from foldwise.operators.train import blend_columns
    s = stand_in_scores(test_payments(spark, root))
    return s.select(ID, blend_columns(["s1", "s2"], "arithmetic").alias("arith"),
                    blend_columns(["s1", "s2"], "geometric").alias("geo"))


BLEND_PREDICTIONS_SQL = f"""
WITH s AS ({SCORES_SQL})
SELECT TransactionID, (s1 + s2) / 2 AS arith, sqrt(s1 * s2) AS geo FROM s
"""


def rank_blend(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the two scores' average ranks, min-max scaled to [0, 1]."""
    from foldwise.operators.train import rank_blend as rb
    s = stand_in_scores(test_payments(spark, root))
    return rb(s, ID, ["s1", "s2"], "blend").select(ID, "blend")


RANK_BLEND_SQL = f"""
WITH s AS ({SCORES_SQL}),
r AS (SELECT TransactionID, (rank() OVER (ORDER BY s1) + count(*) OVER (PARTITION BY s1) - 1 + rank() OVER (ORDER BY s1)) / 2.0 AS r1,
             (rank() OVER (ORDER BY s2) + count(*) OVER (PARTITION BY s2) - 1 + rank() OVER (ORDER BY s2)) / 2.0 AS r2 FROM s),
b AS (SELECT TransactionID, (r1 + r2) / 2 AS v FROM r)
SELECT TransactionID, CASE WHEN max(v) OVER () = min(v) OVER () THEN 0.0
       ELSE (v - min(v) OVER ()) / (max(v) OVER () - min(v) OVER ()) END AS blend
FROM b
"""


def prediction_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlation between the two stand-in scores."""
    return M.prediction_agreement(stand_in_scores(test_payments(spark, root)), "s1", "s2")


PREDICTION_AGREEMENT_SQL = f"""
WITH s AS ({SCORES_SQL}),
r AS (SELECT s1, s2, (rank() OVER (ORDER BY s1) + count(*) OVER (PARTITION BY s1) - 1 + rank() OVER (ORDER BY s1)) / 2.0 AS r1,
             (rank() OVER (ORDER BY s2) + count(*) OVER (PARTITION BY s2) - 1 + rank() OVER (ORDER BY s2)) / 2.0 AS r2 FROM s)
SELECT CASE WHEN stddev_pop(s1) > 0 AND stddev_pop(s2) > 0 THEN corr(s1, s2) END AS pearson,
       CASE WHEN stddev_pop(r1) > 0 AND stddev_pop(r2) > 0 THEN corr(r1, r2) END AS spearman FROM r
"""


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of the pooled amount per product (rank error within 1%)."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    p = pooled_payments(spark, root).where(F.col("TransactionAmt").isNotNull())
    q = p.groupBy("ProductCD").agg(F.percentile_approx("TransactionAmt", probs, accuracy).alias("_q"))
    return q.select("ProductCD", F.posexplode("_q").alias("_i", "value")).select(
        "ProductCD", F.element_at(F.array(*[F.lit(x) for x in probs]), F.col("_i") + 1).alias("p"), "value")


def approx_devices_per_card(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct DeviceInfo values per card1 (HyperLogLog++ sketch per card)."""
    ident = read_table(spark, root, "card_identity").select(ID, "DeviceInfo").where(F.col("DeviceInfo").isNotNull())
    j = pooled_payments(spark, root).select(ID, "card1").join(ident, ID, "inner")
    return j.groupBy("card1").agg(F.approx_count_distinct("DeviceInfo", rsd).alias("devices"))
