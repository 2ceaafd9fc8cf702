import pytest
from tests.oracle import assert_same


def test_csv_export_refuses_existing_folder(spark, sf0001, tmp_path):
    from quarry.plans import visits
    out = str(tmp_path / "csv")
    visits.visit_csv_roundtrip(spark, sf0001, out_path=out)
    with pytest.raises(Exception):
        visits.visit_csv_roundtrip(spark, sf0001, out_path=out)
