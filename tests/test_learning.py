"""Learned reports: held-out accuracy, saved models and basic properties."""

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ledgerlens.plans import learning
from ledgerlens.sources.lines import read_table
from ledgerlens.sources.scams import parse_scam_reports, scam_addresses
from tests.conftest import data_dir


def test_erc20_classifier_holds_up_on_unseen_contracts(spark):
    selectors = learning.selector_sets(read_table(spark, data_dir("sf0.1"), "contract_lines"))
    fold = F.pmod(F.xxhash64("address"), F.lit(10))
    model = learning.fit_erc20_model(selectors.where(fold < 7))
    held_out = selectors.where((fold >= 7) & F.col("label").isNotNull())
    scored = learning.score_contracts(model, held_out).join(held_out.select("address", "label"), "address")
    accuracy = scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert held_out.count() > 50
    assert accuracy >= 0.9


def test_saved_erc20_model_scores_new_contracts_the_same(spark):
    lines = read_table(spark, data_dir("sf0.01"), "contract_lines")
    path = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-model-"), "erc20")
    scored = {r.address: r.score for r in learning.erc20_contract_classifier(lines, path).collect()}
    reloaded = learning.score_contracts(PipelineModel.load(path), learning.selector_sets(lines))
    again = {r.address: r.score for r in reloaded.collect()}
    assert scored.keys() == again.keys()
    assert all(abs(scored[a] - again[a]) < 1e-12 for a in scored)
    same_sets = learning.selector_sets(lines).groupBy("selectors").agg(F.collect_set("address").alias("a"))
    for row in same_sets.collect():
        assert len({round(scored[a], 12) for a in row.a}) == 1


def test_scam_scores_clusters_forecast_and_anomalies_are_well_formed(spark):
    root = data_dir("sf0.01")
    tx, contracts, scams = (read_table(spark, root, t) for t in ("tx_lines", "contract_lines", "scam_json"))
    scores = learning.scam_address_classifier(tx, scams)
    stats = scores.agg(F.min("score"), F.max("score"), F.count(F.lit(1)), F.sum(F.col("listed").cast("int"))).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[2] > 0 and stats[3] > 0
    listed_mean = scores.where("listed").agg(F.avg("score")).first()[0]
    other_mean = scores.where("not listed").agg(F.avg("score")).first()[0]
    assert listed_mean > other_mean
    clusters = learning.address_behaviour_clusters(tx, contracts, k=6)
    assert clusters.select("cluster").distinct().count() <= 6
    assert clusters.count() == clusters.select("address").distinct().count()
    forecast = learning.gas_price_forecast(tx).collect()
    assert sum(1 for r in forecast if r.is_forecast) == 1 and all(r.forecast_gwei > 0 for r in forecast)
    anomalies = learning.transaction_anomaly_scores(tx)
    per_month = anomalies.groupBy("month").agg(F.avg("z_gas").alias("m")).collect()
    assert all(abs(r.m) < 1e-6 for r in per_month)
    assert anomalies.where("anomaly_score < 0").count() == 0


def test_scam_scores_find_addresses_that_were_not_listed_when_learning(spark):
    tx, scams = (read_table(spark, data_dir("sf0.1"), t) for t in ("tx_lines", "scam_json"))
    listed = scam_addresses(parse_scam_reports(scams)).select("address").distinct()
    known = scams.where(F.crc32("doc") % 2 == 0)
    hidden = listed.join(scam_addresses(parse_scam_reports(known)).select("address"), "address", "left_anti").withColumn("hidden", F.lit(True))
    scores = learning.scam_address_classifier(tx, known).where("NOT listed").withColumn("address", F.lower("address"))
    ranked = scores.join(hidden, "address", "left").select("score", F.coalesce("hidden", F.lit(False)).alias("hidden")).toPandas()
    positives = ranked.hidden.sum()
    # the chance that a hidden scam address scores above another address
    above = (ranked.score.rank()[ranked.hidden].sum() - positives * (positives + 1) / 2) / (positives * (len(ranked) - positives))
    assert positives > 30 and above > 0.6
