from depositcast.operators.vocabulary import find_near_matches
from tests.builders import DEPOSIT, hit, session, make_sessions_df
from tests.comparing import sorted_rows


def test_finds_near_matches_differing_in_case_whitespace_or_accents(spark):
    # These misspellings are synthetic test data.
    portfolios = ["SIN TENENCIA"] * 2 + [
        "sin tenencia ",
        "sin tenencia",
        " sin tenencia",
    ]
    portfolios += [
        "Bonos-USD",
        "fima-ars Bonos-USD",
        "bonos-usd\t",
        "bonos-eur",
        "sin_tenencia",
    ]
    hits = [
        hit(DEPOSIT.upper(), "Inversiónes", "success\u200b"),
        hit(DEPOSIT, "inversiones"),
    ]
    rows = [
        session("2024-01-01", "a", hits, segment="MASIVO\u00a0", investor="si\u0301"),
        session("2024-01-01", "b", None, segment="EMINENT", investor="SÍ"),
        *[
            session("2024-01-01", None, [], portfolio=portfolio)
            for portfolio in portfolios
        ],
    ]
    assert sorted_rows(find_near_matches(make_sessions_df(spark, rows))) == [
        ("event_action", "success\u200b", "Success", 1),
        ("event_category", DEPOSIT.upper(), DEPOSIT, 1),
        ("inversor", "SÍ", "si", 1),
        ("inversor", "si\u0301", "si", 1),
        ("portfolio", "Bonos-USD", "bonos-usd", 2),
        ("portfolio", "SIN TENENCIA", "sin tenencia", 2),
        ("portfolio", "sin tenencia ", "sin tenencia", 1),
        ("section", "Inversiónes", "inversiones", 1),
        ("user_type", "MASIVO\u00a0", "MASIVO", 1),
    ]
