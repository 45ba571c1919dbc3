import pytest

from photoz.plans import requests
from photoz.plans.common import reference_sql

from .oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_parse_request_fields_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(requests.parse_request_fields(spark, data_dir), data_dir, reference_sql("parse_request_fields"),
                ["request_id"])
