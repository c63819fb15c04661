import pytest

from oracle import assert_same_rows
from veriyol.plans import host as plans
from veriyol.plans import host_sql as sql

JOBS = ["number_lines", "append_lines", "slice_lines", "grep_context", "project_fields",
        "lowercase_text", "filter_lines", "recent_files", "size_by_prefix", "conf_size_total",
        "largest_entries", "login_alert"]


@pytest.mark.parametrize("job", JOBS)
def test_matches_expected_sql(spark, medium_dir, job):
    assert_same_rows(getattr(plans, job)(spark, medium_dir), getattr(sql, job.upper()),
                     medium_dir)


@pytest.mark.parametrize("job", ["number_lines", "grep_context", "size_by_prefix",
                                 "login_alert", "filter_lines", "largest_entries"])
def test_odd_tables(spark, data_root, job):
    odd = f"{data_root}/odd"
    assert_same_rows(getattr(plans, job)(spark, odd), getattr(sql, job.upper()), odd)
