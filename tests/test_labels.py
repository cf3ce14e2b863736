"""Label normalisation, filling and profiles on small hand-made rows."""

from pyspark.sql import functions as F

from ledgerprep.functions.labels import LabelVocabulary, canonical_label, clean_labels, flag_is_zero

CATALOG = [
    ("", "CLEAN", "ok"), ("clean", "CLEAN", "ok"), ("card_testing", "CARD_TESTING", "probe"),
    ("account_takeover", "ACCOUNT_TAKEOVER", "takeover"), ("geo_anomaly", "GEO_ANOMALY", "geo"),
    ("money_laundering_ring", "MONEY_LAUNDERING_RING", "ring"), ("phishing", "PHISHING", "phish"),
    ("identity_theft", "IDENTITY_THEFT", "identity"),
]


def vocab(spark):
    return LabelVocabulary.from_catalog(spark.createDataFrame(CATALOG, "raw_key string, label string, description string"))


def test_label_cases(spark):
    cases = [
        (0.0, "phishing", "CLEAN"),
        (None, "phishing", "CLEAN"),
        (float("nan"), "phishing", "CLEAN"),
        (0.7, "phishing", "CLEAN"),
        (2.0, "phishing", "PHISHING"),
        (1.0, None, "CLEAN"),
        (1.0, "   ", "CLEAN"),
        (1.0, "Clean", "CLEAN"),
        (1.0, " Card Testing ", "CARD_TESTING"),
        (1.0, "\tgeo_anomaly\n", "GEO_ANOMALY"),
        (1.0, "\xa0card_testing\u3000", "CARD_TESTING"),
        (1.0, "\x1cphishing\x1f", "PHISHING"),
        (1.0, "card  testing", "CARD__TESTING"),
        (1.0, "card-testing", "CARD-TESTING"),
        (1.0, "refund abuse", "REFUND_ABUSE"),
        (1.0, "card\ttesting", "CARD\tTESTING"),
    ]
    df = spark.createDataFrame([(i, f, t) for i, (f, t, _) in enumerate(cases)], "i int, is_fraud double, fraud_type string")
    got = {r.i: r.label for r in df.select("i", canonical_label(F.col("is_fraud"), F.col("fraud_type"), vocab(spark))
                                           .alias("label")).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, _, want in cases]


def test_flag_is_zero(spark):
    df = spark.createDataFrame([(None,), (0.0,), (0.999,), (-0.5,), (1.0,), (-1.0,), (float("nan"),)], "f double")
    assert [r.z for r in df.select(flag_is_zero(F.col("f")).alias("z")).collect()] == \
        [True, True, True, True, False, False, True]


def test_clean_labels_fills_only_missing(spark):
    df = spark.createDataFrame([(None, None), (2, " x "), (0, "")], "is_fraud int, fraud_type string")
    rows = clean_labels(df).collect()
    assert [(r.is_fraud, r.fraud_type) for r in rows] == [(0, ""), (2, " x "), (0, "")]
    assert dict(clean_labels(df).dtypes)["is_fraud"] == "int"
