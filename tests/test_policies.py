"""Row and column policies for different principals."""

from ledgerline.operators.policies import Principal, mask_card_numbers, rls_customer_state
from tests.rows import rows_of

CARDS = "card_id long, card_number string"
CUSTOMERS = "customer_id long, state_code string"


def test_mask_depends_on_role_and_keeps_last_four_characters(spark):
    # Made-up card numbers for the test.
    cards = spark.createDataFrame([(1, "4111-1111-1111-1234"), (2, "12"), (3, None), (4, "98 76 ")], CARDS)
    masked = rows_of(mask_card_numbers(cards, Principal("bi", "PBI_READER")))
    assert masked == [(1, "XXXX-XXXX-XXXX-1234"), (2, "XXXX-XXXX-XXXX-12"), (3, None), (4, "XXXX-XXXX-XXXX- 76 ")]
    for role in ("PCI_READER", "ACCOUNTADMIN"):
        assert rows_of(mask_card_numbers(cards, Principal("x", role))) == rows_of(cards)
    assert rows_of(mask_card_numbers(cards, Principal("x", "pci_reader")))[0][1].startswith("XXXX")


def test_state_row_policy(spark):
    customers = spark.createDataFrame([(1, "VA"), (2, "va"), (3, None), (4, "SP")], CUSTOMERS)
    assert rows_of(rls_customer_state(customers, Principal("VA", "ANALYST"))) == [(1, "VA")]
    assert rows_of(rls_customer_state(customers, Principal("anyone", "DW_ANALYST"))) == rows_of(customers)
    assert rows_of(rls_customer_state(customers, Principal("VA", "ACCOUNTADMIN"))) == [(1, "VA")]
    assert rls_customer_state(customers, Principal("XX", "ANALYST")).count() == 0
