"""Tables that every session finds by name.  Statements are made up for the tests."""

from collections import Counter

from cardflow.plans import curation, enriched
from cardflow.plans import ingest as I
from cardflow.plans.warehouse import Warehouse
from cardflow.schemas import MERCHANTS

from .statements import files_frame
from .test_ingest import PAGE_A, PAGE_B, landing

DIM = [("Corner Bakery", "Bakery", "Dining Out", "", "")] * 2


def test_another_session_sees_later_batches(spark, tmp_path):
    spark.sql(f"CREATE DATABASE cards LOCATION '{tmp_path}/db'")
    wh, dim = Warehouse(spark, str(tmp_path / "wh")), spark.createDataFrame(DIM, MERCHANTS)
    names = (*curation.SET_UP_TABLES, "enriched_transactions")
    I.ingest_new_statements(files_frame(spark, [("gone.pdf", PAGE_A)]), wh)  # of an earlier warehouse
    totals = []
    for _ in range(2):
        curation.set_up(wh, landing(spark), dim, "cards")
        other = spark.newSession()
        totals.append({r[0]: (r[1], r[2] and float(r[2])) for r in curation.table_totals(other, names, "cards").collect()})
    assert totals[0] == totals[1] == {
        "card_payments": (2, 20.0), "card_transactions": (2, 25.0), "card_installments": (1, 99.0), "statement_rejects": (2, None),
        "ingest_ledger": (4, None), "merchant_dim": (2, None), "enriched_transactions": (4, 50.0),
    }
    count = lambda name: other.sql(f"SELECT count(*) FROM cards.{name}").first()[0]
    assert count("card_installments") == 1
    I.ingest_new_statements(files_frame(spark, [("late.pdf", PAGE_B)]), wh)
    assert count("card_installments") == 2 and count("ingest_ledger") == 5

    new_dim = spark.createDataFrame([("Corner Bakery", "Bakery", "Grocery", "", "")], MERCHANTS)
    refreshed = enriched.refresh_enriched_incremental(wh.read("card_transactions"), new_dim, wh, [1])
    assert Counter(other.table("cards.enriched_transactions").collect()) == Counter(refreshed.collect())
    spark.sql("DROP DATABASE cards CASCADE")


def test_names_of_empty_tables(spark, tmp_path):
    spark.sql(f"CREATE DATABASE none LOCATION '{tmp_path}/db'")
    curation.set_up(Warehouse(spark, str(tmp_path / "wh")), landing(spark).limit(0), spark.createDataFrame([], MERCHANTS), "none")
    found = curation.table_totals(spark.newSession(), (*curation.SET_UP_TABLES, "enriched_transactions"), "none").collect()
    assert len(found) == 7 and {r["rows"] for r in found} == {0}
    spark.sql("DROP DATABASE none CASCADE")
