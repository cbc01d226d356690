"""Test entity resolution for players who share a name, using handwritten cases and masked names."""

import pyarrow.parquet as pq
import pytest

from annals.basketball.model import SEASON_SCHEMA
from annals.queries.identity import namesake_split
from annals.queries.inputs import table_path
from annals.queries.inputs_sql import SEASONS
from tests.comparing import connect_duckdb
from tests.helpers import create_arrow_table


def split(spark, data_dir, rows):
    pq.write_table(
        create_arrow_table(rows, SEASON_SCHEMA), table_path(data_dir, "player_seasons")
    )
    return namesake_split(spark, str(data_dir)).toPandas()


def test_rows_are_matched_by_name_attributes_or_period(
    spark, tmp_path, as_on_a_cluster
):
    cases = [
        ("solo", "name", "Solo", "6-6", "North", "07", 2000),
        ("solo", "name", "Solo", "6-7", None, "7", 2001),
        ("elder", "traits", "Twin", "6-6", "North", "1", 2000),
        ("elder", "traits", "Twin", "6-7", " north", None, 2001),
        ("elder", "period", "Twin", None, None, None, 1999),
        ("younger", "traits", "Twin", "6-6", "South", "2", 2001),
        ("younger", "traits", "Twin", "6-6", "South", "2", 2005),
        ("younger", "period", "Twin", "6-6", None, None, 2004),
        ("either", "unresolved", "Twin", "6-6", None, None, 2001),
        ("short", "traits", "Pair", "5-11", None, None, 2000),
        ("tall", "traits", "Pair", "7-0", None, None, 2000),
    ]
    rows = [
        (name, height, college, "X", None, draft_pick, year, i, 1.0, None, None)
        for i, (_, _, name, height, college, draft_pick, year) in enumerate(cases)
    ]
    result = split(spark, tmp_path, [*rows, rows[0], (None, *rows[0][1:])]).sort_values(
        "gp"
    )
    assert list(result.matched_by) == [case[1] for case in cases]
    id_label_pairs = set(zip(result.person_id, (case[0] for case in cases)))
    assert len(id_label_pairs) == result.person_id.nunique() == 6


def make_undrafted_row(year, country, height="6-6", college=None, games=50):
    return (
        "Sam",
        height,
        college,
        country,
        "Undrafted",
        "Undrafted",
        year,
        games,
        1.0,
        None,
        None,
    )


CAREERS = {
    "two countries in one season": [
        [make_undrafted_row(2000, "X"), make_undrafted_row(2001, "X")],
        [
            make_undrafted_row(2001, "Y"),
            make_undrafted_row(2002, "Y"),
            make_undrafted_row(2003, None),
        ],
    ],
    "a gap of 26 years": [
        [make_undrafted_row(1996, "X")],
        [make_undrafted_row(2022, "X")],
    ],
    "another country after a long break": [
        [make_undrafted_row(1996, "X")],
        [make_undrafted_row(2003, "Y")],
    ],
    "a move and a comeback": [
        [
            make_undrafted_row(1996, "X"),
            make_undrafted_row(1997, "Y"),
            make_undrafted_row(2004, "Y"),
        ]
    ],
    "rows without a college that follow a career": [
        [make_undrafted_row(year, "X", college="North") for year in (1996, 1997)],
        [
            make_undrafted_row(2009, "X", college="South"),
            *(make_undrafted_row(year, "X") for year in (2010, 2011, 2012)),
        ],
    ],
    "a row that only its country places": [
        [make_undrafted_row(2000, "X", college="North")],
        [make_undrafted_row(2000, "Y", college="South"), make_undrafted_row(2003, "Y")],
    ],
}


def test_disambiguates_players_by_country_conflicts_and_career_gaps(spark, tmp_path):
    people = [(case, career) for case, careers in CAREERS.items() for career in careers]
    rows = [(case, *row[1:]) for case, career in people for row in career]
    result = split(spark, tmp_path, rows)
    actual = [
        (
            *set(person.player_name),
            sorted(zip(person.season, person.country.fillna(""))),
        )
        for _, person in result.groupby("person_id")
    ]
    expected = [
        (case, [(row[6], row[3] or "") for row in career]) for case, career in people
    ]
    assert sorted(actual) == sorted(expected)
    assert result.is_preferred.all() and not result.is_revision.any()


def test_prefers_revision_with_most_games(spark, tmp_path):
    rows = [make_undrafted_row(2000, "X", games=games) for games in (40, 82, None)] + [
        make_undrafted_row(2001, "X")
    ]
    result = split(spark, tmp_path, rows)
    assert result.person_id.nunique() == 1
    assert sorted(result[result.is_preferred].gp) == [50, 82]
    assert list(result[~result.is_revision].season) == [2001]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_duplicate_seasons_in_raw_data_are_flagged_as_revisions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = namesake_split(spark, data_dir).toPandas()
    valid_rows_sql = "SELECT DISTINCT * FROM player_seasons WHERE player_name NOTNULL AND season NOTNULL"
    assert len(result) == len(connect_duckdb(data_dir).sql(valid_rows_sql))
    season_groups = result.groupby(["person_id", "season"])
    assert (result.is_revision == (season_groups.season.transform("size") > 1)).all()
    assert (season_groups.is_preferred.sum() == 1).all()
    countries = result.country.str.lower().str.strip().replace("", None)
    assert countries.groupby([result.person_id, result.season]).nunique().max() == 1


def test_resolves_masked_players_with_high_precision_and_recall(
    spark, medium_tables, tmp_path
):
    # Each group of three players shares a synthetic name; the gp column holds the ground-truth ID.
    masked_sql = f"""
        SELECT * EXCLUDE (person) REPLACE ('Name ' || person // 3 AS player_name, person AS gp)
        FROM (
            SELECT *, dense_rank() OVER (ORDER BY md5(player_name)) AS person FROM {SEASONS}
            QUALIFY count(DISTINCT draft_year) OVER (PARTITION BY player_name) = 1)"""
    rows = connect_duckdb(medium_tables).sql(masked_sql).fetchall()
    result = split(spark, tmp_path, rows)
    assert len(result) == len(rows)

    def count_pairs(group_cols):
        sizes = result.groupby(group_cols).size()
        return (sizes * (sizes - 1)).sum()

    true_positives = count_pairs(["person_id", "gp"])
    assert true_positives / count_pairs(["person_id"]) >= 0.98
    assert true_positives / count_pairs(["gp"]) >= 0.98
