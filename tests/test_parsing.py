"""Test parsing report text into typed hourly records. The malformed and edge-case lines are synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from meritgrid.datasets import DEMAND, GENERATION, PRICE
from meritgrid.operators import joins, parsing
from meritgrid.operators.manifest import get_landed_reports, find_missing_reports
from meritgrid.operators.xml_reports import FUEL_NAMES
from meritgrid.sources.reports import reports_in_tables
from tests.support import (
    HOUR,
    START,
    LandingBuilder,
    append_parquet_file,
    day_xml,
    record_xml,
    regular_record_xml,
    rows,
    count_scanned_rows,
)

MALFORMED, SKIPPED = "malformed", "skipped"
DAY = "2020-01-01"


def get_parse_outcomes(spark, dataset, lines):
    """Map each line to ``MALFORMED``, ``SKIPPED`` or its parsed ``(timestamp, *values)`` tuples."""
    landing = LandingBuilder()
    line_by_report_id = {landing.add(dataset, [line]): line for line in lines}
    reports_df, records_df = landing.parsed(spark, dataset)
    outcomes = {}
    for row in sorted(
        parsing.extract_hourly_records(dataset, reports_df, records_df).collect()
    ):
        values = [row[column] for column in dataset.value_columns]
        outcomes.setdefault(line_by_report_id[row.report_id], []).append(
            (row.datetime, *values)
        )
    for line in parsing.get_malformed_lines(dataset, reports_df, records_df).collect():
        assert line.line_text not in outcomes
        outcomes[line.line_text] = MALFORMED
    return {line: outcomes.get(line, SKIPPED) for line in lines}


def test_parses_demand_lines(spark):
    expected = {
        "2020-01-01,1,20,10": [(START, 10, 20)],
        '"2020-01-01","24"," +20 ",-0010': [(START + 23 * HOUR, -10, 20)],
        "2019-12-31,25,0,2147483647": [(START, 2147483647, 0)],
        "2020-01-01,0,1,1": [(START - HOUR, 1, 1)],
        "2015-03-08,3,1,1": [(datetime(2015, 3, 8, 2), 1, 1)],
        **dict.fromkeys([None, "", ",,,", ",1,20,10", '"",1,20,10'], SKIPPED),
        **dict.fromkeys(
            ["2020-01-01,1,20", "2020-01-01,1,20,10,", "2020-01-01,,20,10", "2020-01"],
            MALFORMED,
        ),
        **{
            f"2020-01-01,1,20,{bad}": MALFORMED
            for bad in ["", "1.0", '"1,000"', "1e3", "2147483648", '"1', "٣"]
        },
        **{
            f"{bad},1,20,10": MALFORMED
            for bad in ["2019-02-29", "2020-1-01", " 2020-01-01", "2020/01/01", " "]
        },
    }
    assert get_parse_outcomes(spark, DEMAND, expected) == expected


def test_parses_price_lines(spark):
    prices = {
        '"1,402.50",9,9': "1402.5",
        '"1,402.50" ,9': "1402.5",
        " -4.5 ": "-4.5",
        "-3.00005": "-3.0001",
        "0.00004999": "0",
        "51.": "51",
        "1e2": "100",
        "999999.99994": "999999.9999",
        **dict.fromkeys(
            ["", "n/a", "nan", "inf", "$31.20", "--", "999999.99995", "1e-999999999"]
        ),
    }
    expected = {
        f"{DAY},1,{text}": [(START, value and Decimal(value))]
        for text, value in prices.items()
    }
    expected |= {
        f"{DAY},1": [(START, None)],
        f"{DAY},H1,5": MALFORMED,
        DAY: MALFORMED,
        ",1,5": SKIPPED,
    }
    assert get_parse_outcomes(spark, PRICE, expected) == expected


def test_parses_generation_lines(spark):
    valid_xml = day_xml(DAY, regular_record_xml(1))
    one_hour = [(START, 1, 2, 3, 4, 5, 6)]
    malformed_lines = [
        valid_xml[:-1],
        valid_xml.removesuffix("</DailyData>"),
        valid_xml.replace("</Fuel>", "</Fule>", 1),
        valid_xml.replace("WIND", "WIND & RAIN"),
        valid_xml + "trailing text",
        valid_xml + valid_xml,
        valid_xml + "<Note/>",
        *[
            f"{valid_xml}</{tag}>{suffix}"
            for tag in ("Line", "packedLine")
            for suffix in ("junk", "</DailyData>")
        ],
        *[
            line
            for space in ("&#32;", "<![CDATA[ ]]>")
            for line in (space + valid_xml, valid_xml + space)
        ],
        f' <?xml version="1.0"?>{valid_xml}',
        f"<!-- not -- a comment -->{valid_xml}",
        f'<!DOCTYPE DailyData [<!ENTITY fuel "GAS">]>{valid_xml.replace("GAS", "&fuel;")}',
        valid_xml.replace(f"<Day>{DAY}</Day>", ""),
        day_xml("2020-02-30"),
        *[day_xml(DAY, record_xml(hour, [])) for hour in ("", "1B", 2**31)],
        *[
            day_xml(DAY, record_xml(1, [("GAS", output), ("GAS", 1)]))
            for output in ("", "1.5", 2**31)
        ],
    ]
    expected = {
        valid_xml: one_hour,
        f"\t  {valid_xml} <!-- checked -->": one_hour,
        valid_xml.replace("><", "> <"): one_hour,
        f'<?xml version="1.0" encoding="UTF-8"?><!DOCTYPE DailyData><?style none?>{valid_xml}': one_hour,
        day_xml(
            DAY,
            regular_record_xml(1),
            '<HourlyData packedHours="[[5,1,2,3,4,5,6]]" packed=""/>',
        ): one_hour,
        day_xml(DAY, '<HourlyData packedHours="[[5,1,2,3,4,5,6]]"/>'): SKIPPED,
        day_xml(DAY, regular_record_xml("01", ["001", "02", 3, 4, 5, 6])): one_hour,
        day_xml(DAY, regular_record_xml(1, ["-0", "-08", "00", 4, 5, 6])): [
            (START, 0, -8, 0, 4, 5, 6)
        ],
        day_xml(DAY, regular_record_xml(1, [2**31 - 1, "+2", 3, 4, 5, 6])): [
            (START, 2**31 - 1, 2, 3, 4, 5, 6)
        ],
        valid_xml.replace("<DailyData>", '<DailyData xmlns="urn:example">').replace(
            "GAS", "<![CDATA[GAS]]>"
        ): one_hour,
        day_xml(
            DAY, regular_record_xml(1), f"<!--{regular_record_xml(2)}-->"
        ): one_hour,
        day_xml(
            DAY,
            record_xml(None, [("GAS", "n/a")]),
            "<HourlyData/>",
            regular_record_xml(1),
        ): one_hour,
        day_xml(DAY, "<HourlyData><Hour> +25 </Hour><FuelTotal/></HourlyData>"): [
            (START + 24 * HOUR, *[0] * 6)
        ],
        **dict.fromkeys([None, "<html>", day_xml(DAY)], SKIPPED),
        **dict.fromkeys(malformed_lines, MALFORMED),
    }
    assert get_parse_outcomes(spark, GENERATION, expected) == expected


def test_random_days_round_trip_through_xml(spark):
    rng, expected = random.Random(3), {}
    ignored_entries = [
        ("gas", 7),
        (" GAS", 7),
        ("OIL &amp; DIESEL", "n/a"),
        ("", 7),
        (None, 7),
        ("WIND", None),
    ]
    for _ in range(60):
        records, expected_rows = [], []
        for hour in range(1, 25):
            outputs = {fuel: rng.randrange(-50, 15_000) for fuel in FUEL_NAMES}
            entries = list(outputs.items())
            if rng.random() < 0.3:
                entries = rng.sample(entries, rng.randrange(7))
                outputs = dict(entries)
                entries = [
                    *[(fuel, 1) for fuel, _ in entries[:2]],
                    *entries,
                    *rng.sample(ignored_entries, 2),
                ]
            records.append(record_xml(hour, entries))
            expected_rows.append(
                (
                    START + (hour - 1) * HOUR,
                    *(outputs.get(fuel, 0) for fuel in FUEL_NAMES),
                )
            )
        expected[day_xml(DAY, *records)] = expected_rows
    assert get_parse_outcomes(spark, GENERATION, expected) == expected


def test_reports_require_exact_file_name_and_year_in_range(spark):
    landing = LandingBuilder()
    valid_id = landing.add(DEMAND, [], year=2016)
    for name in [
        "pub_demand_2015.csv",
        "PUB_Demand_2015.csv.tmp",
        "PUB_Demand_2015.csv\n",
        "PUB_Demand_2014.csv",
    ]:
        landing.add(DEMAND, [], name=name)
    files_df = landing.reports(spark, DEMAND).files
    assert rows(
        get_landed_reports(DEMAND, files_df.union(files_df)), "report_id", "source_year"
    ) == [(valid_id, 2016)]
    assert rows(find_missing_reports(DEMAND, files_df, range(2015, 2018))) == [
        (1, 2015),
        (1, 2017),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_other_datasets_are_skipped_with_or_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    landing = LandingBuilder()
    for dataset in (PRICE, DEMAND, PRICE):
        landing.add(dataset, [f"{DAY},1,20,10"])
    reports_df, records_df = landing.parsed(spark, PRICE)
    assert rows(records_df, "report_id") == [(1,), (3,)]
    assert rows(
        parsing.extract_hourly_records(PRICE, reports_df, records_df),
        "report_id",
        "price",
    ) == [(1, 20), (3, 20)]


@pytest.mark.parametrize("wanted", [[], [1, 200], list(range(3, 200, 7))])
def test_scans_only_batch_lines_for_non_contiguous_report_ids(spark, tmp_path, wanted):
    for report_id in range(1, 201):
        landing = LandingBuilder()
        landing.add(PRICE, [f"{DAY},1,20"] * 6, report_id=report_id)
        for table in ("report_files", "csv_lines"):
            append_parquet_file(tmp_path, table, landing.tables[table])
    files_df, read_lines = reports_in_tables(spark, tmp_path, PRICE)
    batch_df = get_landed_reports(
        PRICE, files_df.filter(files_df.report_id.isin(wanted))
    )
    assert count_scanned_rows(
        parsing.parse_lines(PRICE, batch_df, read_lines(batch_df)), "csv_lines"
    ) == 10 * len(wanted)
