"""The transaction table after files in any order equals the transactions of all rows."""

import pytest
from pyspark.sql import functions as F

from relaykit.operators.transactions import transaction_rows
from relaykit.operators.upserts import upsert_transactions
from relaykit.plans.chain import Chain
from relaykit.sources.tables import read_raw


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_table_equals_all_rows_read(spark, odd, tmp_path, order):
    marks, settings = read_raw(spark, odd, "span_marks"), read_raw(spark, odd, "config_log")
    late = lambda df, k: df.where((F.pmod(F.xxhash64("source_id", "seq"), F.lit(5)) == 0) == bool(k))
    for k in order:
        # A few rows come in both files.
        again = F.pmod(F.xxhash64("seq"), F.lit(20)) == 0
        current = upsert_transactions(spark, str(tmp_path), late(marks, k).union(marks.where(again)), late(settings, k))
    found = sorted(current.collect(), key=lambda r: (r.source_id, r.root_span_id))
    want = sorted(transaction_rows(Chain(spark, odd).latest_transactions).select(current.columns).collect(),
                  key=lambda r: (r.source_id, r.root_span_id))
    assert found == want and found
