import datetime as dt

import pytest

from resettle.params import Scope, Terms, window_check


def test_compact_dates_parse_and_order():
    assert window_check("20220101", "20221231") == (dt.date(2022, 1, 1), dt.date(2022, 12, 31))


def test_reversed_window_is_an_error():
    with pytest.raises(ValueError):
        window_check("20221231", "20220101")


@pytest.mark.parametrize("bad", ["", "   ", None, "2022-13-01", "abc", "2022011"])
def test_unparseable_ends_are_errors(bad):
    with pytest.raises(ValueError):
        window_check(bad, "20221231")


def test_scope_rejects_reversed_window():
    with pytest.raises(ValueError):
        Scope("NRT", dt.date(2021, 6, 1), dt.date(2021, 1, 1))


def test_terms_reject_reversed_rate_period():
    from resettle.params import RatePeriod

    with pytest.raises(ValueError):
        Terms(rates=(RatePeriod(dt.date(2022, 1, 1), dt.date(2021, 1, 1), 0.05),))
