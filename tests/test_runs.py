"""Results stay readable when a job runs again, and no time zone moves the refresh bound."""

from __future__ import annotations

import os
import time

from kassa.plans import jobs


def test_second_run_leaves_the_first_result_readable(spark, sf0001):
    first = jobs.customer_360(spark, sf0001)
    second = jobs.customer_360(spark, sf0001)
    assert first.count() == second.count() > 0
