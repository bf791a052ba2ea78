import decimal
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from fundlens.functions import numeric as N

CTX = decimal.Context(prec=50)


def _half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_monthly_inflation_matches_exact_twelfth_root_for_every_rate(spark):
    rates = spark.range(-9999, 100000).select((F.col("id") / 100).cast("decimal(5,2)").alias("f"))
    got = {r.f: r.m for r in rates.select("f", N.monthly_from_annual("f").alias("m")).collect()}
    assert len(got) == 109999
    bad = []
    for f, m in got.items():
        base = CTX.divide(Decimal(100) + f, Decimal(100))
        exact = CTX.power(base, CTX.divide(Decimal(1), Decimal(12))) - 1 if base > 0 else Decimal(-1)
        if _half_up(exact, 4) != m:
            bad.append((f, m, exact))
    assert not bad, bad[:5]


def test_period_return_is_exact_on_ties(spark):
    pairs = [(Decimal("200.0000"), Decimal("200.0100")), (Decimal("100.0000"), Decimal("100.0050")),
             (Decimal("3.0000"), Decimal("3.00015")), (Decimal("7.0000"), Decimal("6.99965"))]
    pairs += [(Decimal(q) / 100, Decimal(p) / 100) for q in range(9990, 10011) for p in range(9990, 10011)]
    df = spark.createDataFrame([(str(q), str(p)) for q, p in pairs], "q string, p string").select(
        F.col("q").cast(N.PRICE).alias("q"), F.col("p").cast(N.PRICE).alias("p"))
    rows = df.select("q", "p", N.period_return("p", "q").alias("r")).collect()
    for r in rows:
        assert r.r == _half_up(CTX.divide(r.p - r.q, r.q), 4), r


def test_compounded_products_round_like_exact_ties(spark):
    cases = [["0.1000", "0.0005"], ["0.0500", "0.0100"], ["-0.1000", "0.1000", "0.1000"],
             ["0.0001"] * 5, ["-1.0000", "0.2500"], ["0.0125", "0.0125", "0.0125", "0.0125"]]
    rows = [(i, r) for i, rs in enumerate(cases) for r in rs]
    df = spark.createDataFrame(rows, "g int, r string").select("g", F.col("r").cast(N.RETURN).alias("r"))
    got = {r.g: (r.ret, r.pct) for r in df.groupBy("g").agg(N.compounded("r").alias("p")).select(
        "g", N.product_return("p").alias("ret"), N.product_percent("p").alias("pct")).collect()}
    for i, rs in enumerate(cases):
        exact = Decimal(1)
        for r in rs:
            exact *= 1 + Decimal(r)
        assert got[i][0] == _half_up(exact - 1, 4), (rs, got[i])
        assert got[i][1] == _half_up((exact - 1) * 100, 2), (rs, got[i])
