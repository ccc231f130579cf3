"""Bills covered by a payment, against trying all choices, and whole groups in Spark."""

import itertools
import random
from decimal import Decimal

import numpy as np

from ledgerloom.operators import open_items


def test_bills_that_add_up(monkeypatch):
    rng = random.Random(1)
    for listed in (1 << 22, 20, 0):
        monkeypatch.setattr(open_items, "LISTED_SUMS", listed)
        for _ in range(400):
            amounts = np.array(sorted(rng.sample(range(1, 40), rng.randint(1, 5))), np.int64)
            copies = np.array([rng.randint(1, 3) for _ in amounts], np.int64)
            payment = rng.randint(-2, int(amounts @ copies) + 2)
            possible = {int(np.dot(c, amounts)) for c in itertools.product(*(range(n + 1) for n in copies))}
            found = open_items.covered(amounts, copies, payment)
            assert (found is not None) == (payment in possible)
            if found is not None:
                assert int(found @ amounts) == payment and (found >= 0).all() and (found <= copies).all()


def test_lump_payments(spark):
    def bill(customer, order, sale, due, principal=1):
        sale, due = Decimal(sale), Decimal(due)
        return ("01.2026", "US", order, customer, Decimal(principal), sale, due - sale)

    rows = [bill("a", "1", 30, 30), bill("a", "2", 0, 50), bill("a", "3", 40, 40), bill("b", "1", 5, 5),
            bill("c", "1", 2, 3), bill("c", "2", 2, 3), bill("d", "1", 0, 7), bill("d", "2", 0, 7), bill("e", "1", -9, 7),
            bill("e", "2", 0, 7), bill("a", "4", 9, 9, 0), *(bill("hot", f"{i:05}", "9.99" if i % 3 else 0, "9.99")
                                                             for i in range(3000))]
    recon = spark.createDataFrame(rows, "period string, country string, order_id string, customer_internal_id string, "
                                        "principal decimal(18,2), sale decimal(18,2), delta decimal(18,2)")
    found = {(r.customer_internal_id, r.order_id): r for r in open_items.match_lump_payments(recon).collect()}
    assert [found["a", i].paid for i in "123"] == [True, False, True] and ("a", "4") not in found
    assert ("b", "1") not in found and found["c", "1"].matched is False and found["c", "1"].paid is None
    assert [found["d", i].paid for i in "12"] == [False, False] and not found["e", "1"].matched
    hot = [r for (customer, _), r in found.items() if customer == "hot"]
    assert len(hot) == 3000 and sum(r.due for r in hot if r.paid) == hot[0].payment == Decimal("19980.00")
