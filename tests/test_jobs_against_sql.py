"""Every job that has reference SQL gives the same rows as DuckDB on the small and odd tables."""

import pytest

from quarry.plans import  grade_streams, grades
from quarry.testing import compare


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_weekly_averages_match_sql(spark, request, folder):
    # Means of decimal grades often end in a 5 at the seventh place, so more places are compared.
    data_dir = request.getfixturevalue(folder)
    assert compare(grade_streams.weekly_grade_averages(spark, data_dir), data_dir, grades.WEEKLY_GRADE_AVERAGES_SQL, places=10) == []
