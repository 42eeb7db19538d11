"""Round-trip tests for the delimited file and database sinks."""

from collections import Counter
from itertools import product
from unittest import mock

import pytest
from pyspark.sql.functions import raise_error

from ledgerloom.schemas import DATE, MONEY, TEXT, TOTAL, columns
from ledgerloom.sinks import delimited
from ledgerloom.sinks.database import Database, DatabaseTable
from tests.support import to_multiset, configured, day, make_df

SCHEMA = columns(day=DATE, amount=MONEY, note=TEXT)


def test_delimited_round_trip_preserves_special_characters(spark, tmp_path):
    fragments = [
        "",
        "\\",
        "N",
        "n",
        "t",
        "\t",
        "\n",
        "\r",
        '"',
        " ",
        "é",
        "\u2028",
        "\0",
        "\ufeff",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)] + [None]
    df = make_df(spark, SCHEMA, *({"note": text} for text in texts))
    delimited.write_slots(df, ["day", "note", None, "note"], str(tmp_path / "out"))
    actual_df = delimited.read_slots(
        spark, str(tmp_path / "out"), delimited.slot_schema(4)
    )
    assert to_multiset(actual_df) == Counter((None, text, None, text) for text in texts)


def test_delimited_amounts_use_plain_notation_with_two_decimals(spark, tmp_path):
    amounts = ["0.00", "-0.05", "1000000.00", "999999999999999999.99"]
    output_dir = str(tmp_path / "out")
    delimited.write_slots(
        make_df(spark, SCHEMA, *({"amount": amount} for amount in amounts)),
        ["amount"],
        output_dir,
    )
    assert to_multiset(
        delimited.read_slots(spark, output_dir, delimited.slot_schema(1)), "slot_01"
    ) == Counter(amounts)


@pytest.fixture
def table(spark):
    db_table = DatabaseTable(spark, Database.embedded(spark), "lines", SCHEMA, "day")
    dates = ["2024-01-01", "2024-01-02", "2024-01-03", None]
    db_table.append(
        make_df(
            spark, SCHEMA, *({"day": date, "note": f"old {date}"} for date in dates)
        )
    )
    return db_table


def test_database_round_trip_is_lossless(spark, table):
    edge_cases = [
        {"note": ""},
        {},
        {},
        {
            "day": "1999-12-31",
            "amount": "-999999999999999999.99",
            "note": "ế\n" * 40_000,
        },
    ]
    table.overwrite(make_df(spark, SCHEMA, *edge_cases))
    assert to_multiset(table.read()) == to_multiset(make_df(spark, SCHEMA, *edge_cases))


def test_database_replaces_only_the_given_days(spark, table):
    for _ in range(2):
        table.replace_days(
            make_df(spark, SCHEMA, {"day": "2024-01-02", "note": "new"}),
            [day("2024-01-02")],
        )
    assert to_multiset(table.read(), "note") == Counter(
        ["old 2024-01-01", "new", "old 2024-01-03", "old None"]
    )
    table.replace_between(make_df(spark, SCHEMA), day("2024-01-02"))
    assert to_multiset(table.read(), "note") == Counter(["old 2024-01-01", "old None"])


def test_replace_scopes_matches_strings_exactly(spark):
    table = DatabaseTable(
        spark, Database.embedded(spark), "cards", SCHEMA, code_column="note"
    )
    notes = ["a_1", "a_1 ", "ab1", "A_1", "100%!", "100x!", "it's", "", " ", None]
    table.overwrite(make_df(spark, SCHEMA, *({"note": note} for note in notes)))
    replaced_notes = ["a_1", "100%!", "it's", "", *map(str, range(60))]
    table.replace_scopes(
        make_df(spark, SCHEMA, {"note": "new 7"}),
        [{"note": note} for note in replaced_notes],
    )
    assert to_multiset(table.read(), "note") == Counter([*notes, "new 7"]) - Counter(
        replaced_notes
    )


def test_initial_load_commits_by_month_and_preserves_decimal_precision(spark):
    schema = columns(day=DATE, amount=TOTAL)
    large_amount = "-" + "9" * 36 + ".25"
    dates = ["2024-01-31", "2024-02-01", "2024-05-05", None]
    df = make_df(
        spark, schema, *({"day": date, "amount": large_amount} for date in dates)
    )
    table = DatabaseTable(spark, Database.embedded(spark), "lines", schema, "day")
    with mock.patch.object(table, "_publish", wraps=table._publish) as publish_spy:
        table.fill(df, rows_per_commit=1)
    assert publish_spy.call_count == 3 and to_multiset(table.read()) == to_multiset(df)
    assert table.read_between(day("2024-02-01")).count() == 2


def test_append_to_existing_table_resolves_columns_by_name(spark):
    database = Database.embedded(spark)
    row = {"debit": 1, "credit": 2}
    for schema in (
        columns(debit=MONEY, credit=MONEY),
        columns(credit=MONEY, debit=MONEY),
    ):
        DatabaseTable(spark, database, "balances", schema).append(
            make_df(spark, schema, row)
        )
    assert to_multiset(
        spark.read.jdbc(database.url, "balances"), "debit", "credit"
    ) == {(1, 2): 2}


def test_failed_overwrite_preserves_existing_rows(spark, table):
    failing_df = (
        make_df(spark, SCHEMA, {"day": "2024-01-02"})
        .repartition(2)
        .withColumn("note", raise_error("lost link"))
    )
    with pytest.raises(Exception, match="lost link"):
        table.overwrite(failing_df)
    assert table.read().count() == 4


def test_task_retry_does_not_publish_duplicates(spark, table, monkeypatch):
    original_write = table._write
    pending_repeats = [2]

    def write_with_one_retry(df, table_name):
        for _ in range(
            pending_repeats.pop() if pending_repeats and not df.isEmpty() else 1
        ):
            original_write(df, table_name)

    monkeypatch.setattr(table, "_write", write_with_one_retry)
    table.append(make_df(spark, SCHEMA, {"note": "new"}))
    assert not pending_repeats and to_multiset(table.read(), "note")["new"] == 1


def test_connection_uses_session_config_and_hides_password(spark):
    assert Database.configured(spark) is None
    # The URL and password are dummy values.
    jdbc_conf = {
        "spark.ledgerloom.jdbc.url": "jdbc:example://host/db",
        "spark.ledgerloom.jdbc.password": "not-a-secret",
    }
    with configured(spark, {**jdbc_conf, "spark.ledgerloom.jdbc.connections": "32"}):
        database = Database.configured(spark)
    assert (database.url, database.properties) == (
        "jdbc:example://host/db",
        {"password": "not-a-secret"},
    )
    assert database.connections == 32 and "not-a-secret" not in repr(database)
