from datetime import date

import pytest
from landfall.operators.fact import shape_fact
from landfall.plans import queries
from landfall.plans.corrections import merge_corrections
from landfall.sources.raw import RawTables
from tests.helpers import (
    APR,
    FEB,
    JAN,
    MAR,
    assert_rows_equal,
    write_month_file,
    make_raw_df,
    make_record,
)

NEW_YEARS_EVE = date(2015, 12, 31)


@pytest.fixture
def raw(spark, tmp_path) -> RawTables:
    """Create monthly files: January with a duplicate, February with two late records, and April. March is missing."""
    write_month_file(
        tmp_path, JAN, [make_record(1), make_record(1), make_record(2, i94yr=None)]
    )
    write_month_file(
        tmp_path,
        FEB,
        [
            make_record(1, FEB),
            make_record(2, FEB, JAN),
            make_record(3, FEB, NEW_YEARS_EVE),
        ],
    )
    write_month_file(tmp_path, APR, [make_record(1, APR)])
    return RawTables(spark, tmp_path)


def count_rows_per_file(warehouse):
    return warehouse["fact"].groupBy("file_month").count()


def test_shape_fact_renames_columns_and_decodes_dates(spark):
    row = make_record(
        1, stay=2.5, admnum=77, visatype="B2", i94bir=40, visapost="POS", gender="F"
    )
    records_df = make_raw_df(
        spark, "arrival_records", [row | {"airline": "XA", "fltno": "042"}]
    )
    assert shape_fact(records_df).first().asDict() == {
        "immigration_id": 77,
        "immigrant_country": 101,
        "arrival_date": JAN,
        "departure_date": date(2016, 1, 3),
        "arrival_port": "AAA",
        "destination_state": "NO",
        "arrival_mode": 1,
        "visa_type": 2,
        "visa_classification": "B2",
        "age": 40,
        "visa_issued_at": "POS",
        "gender": "F",
        "airline": "XA",
        "flightnum": "042",
        "arrival_month": 1,
        "arrival_year": 2016,
    }


@pytest.mark.parametrize("order", [(JAN, FEB, MAR), (MAR, JAN, FEB, MAR, JAN)])
def test_merge_keeps_latest_correction_in_any_load_order_and_across_years(
    spark, warehouse, order
):
    records_by_month = {
        JAN: [
            make_record(1, admnum=1, i94yr=2061),
            make_record(2, admnum=2, i94yr=None),
            make_record(3, admnum=3),
        ]
        + [make_record(4, admnum=None)] * 2,
        FEB: [
            make_record(1, FEB, admnum=1),
            make_record(2, FEB, admnum=1, i94addr=None),
        ],
        MAR: [make_record(1, MAR, admnum=2, i94addr="SO")] * 2
        + [make_record(2, MAR, admnum=4)],
    }
    for month in order:
        merge_corrections(
            warehouse, make_raw_df(spark, "arrival_records", records_by_month[month])
        )

    assert_rows_equal(
        warehouse["admissions"].select(
            "immigration_id", "arrival_year", "destination_state"
        ),
        [(1.0, 2016, None), (2.0, 2016, "SO"), (3.0, 2016, "NO"), (4.0, 2016, "NO")],
    )
    assert_rows_equal(
        warehouse["unnumbered_records"].select("file_month", "cicid"), [(JAN, 4)]
    )
