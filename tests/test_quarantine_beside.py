"""The quarantine found beside the current payments equals the one from all versions."""

from collections import Counter

from paylens.operators import feed
from tests.fixtures import payments_df


def test_equals_the_quarantine_of_all_versions(spark):
    # Made-up versions: valid then invalid, invalid then valid, twice invalid, a copy.
    payments = payments_df(
        spark,
        [
            ("a", "g", "2022-01-01", 1, 1, "2022-01-02 00:00:00"),
            (None, "g", "2022-01-01", 1, 1, "2022-01-03 00:00:00"),
            ("b", "g", None, 1, 2, "2022-01-02 00:00:00"),
            ("b", "g", "2022-01-01", 1, 2, "2022-01-03 00:00:00"),
            (None, "g", "2022-01-01", 1, 3, "2022-01-02 00:00:00"),
            ("c", "g", None, 1, 3, "2022-01-03 00:00:00"),
            ("c", "g", None, 1, 3, "2022-01-03 00:00:00"),
        ],
    )
    found = feed.quarantine_beside(payments, feed.current_payments(payments)).collect()
    assert Counter(found) == Counter(feed.payment_quarantine(payments).collect()) and len(found) == 2
