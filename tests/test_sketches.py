"""Check that sketch estimates stay within their stated error bounds."""

from collections import Counter

from tests.builders import make_df, collect_tuples
from tests.comparing import game_facts
from turnout.analytics import queries, sketches
from turnout.sources.inputs import read_input


def test_fill_quantile_rank_error_is_within_one_percent(spark, data_dir):
    games = game_facts(data_dir, "fill > 0")
    fill_rates_by_venue = {None: games.fill} | dict(
        iter(games.groupby("venue_id").fill)
    )
    estimates = queries.approx_fill_quantiles(spark, data_dir).collect()
    assert Counter(row.venue_id for row in estimates) == Counter(
        fill_rates_by_venue.keys()
    )
    for row in estimates:
        fill_rates = fill_rates_by_venue[row.venue_id]
        assert row.game_count == len(fill_rates)
        for name, quantile in sketches.QUANTILES.items():
            assert (fill_rates < row[name]).sum() <= (quantile + 0.01) * len(
                fill_rates
            ) + 1
            assert (fill_rates <= row[name]).sum() >= (quantile - 0.01) * len(
                fill_rates
            ) - 1


def test_incrementally_written_sketches_can_be_merged(spark, data_dir, tmp_path):
    input_df = read_input(spark, data_dir, "games")
    summary_table = sketches.write_monthly_summaries(
        input_df.where("id % 2 = 0"), str(tmp_path)
    )
    summary_table.append(sketches.build_monthly_summaries(input_df.where("id % 2 = 1")))
    estimates = sketches.approx_distinct_matchups(summary_table.read()).collect()

    games = game_facts(data_dir, "season IS NOT NULL")
    games_by_period = {(None, None): games} | dict(
        iter(games.groupby(["season", games.game_dt.dt.month]))
    )
    games_by_period |= {
        (season, None): rows for season, rows in games.groupby("season")
    }
    assert len(estimates) == len(games_by_period)
    for row in estimates:
        period_games = games_by_period[row.season, row.month_no]
        team_pairs = period_games[["team_id", "opponent_team_id"]].dropna().to_numpy()
        venue_count = period_games.venue_id.nunique()
        matchup_count = len(set(map(frozenset, team_pairs)))
        assert row.game_count == len(period_games)
        assert abs(row.venue_estimate - venue_count) <= 0.03 * venue_count
        assert abs(row.matchup_estimate - matchup_count) <= 0.03 * matchup_count


def test_finds_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"Sky Show": 30_000, "sky show": 1_000, "提灯 🎬": 1_000, "Nearly": 799}
    titles = [*Counter(counts).elements(), *[None] * 5_000]
    titles += [f"One-off {i}" for i in range(100_000 - sum(counts.values()))]
    promotions_df = make_df(spark, "event string", zip(titles)).repartition(3)
    estimates = dict(collect_tuples(sketches.approx_frequent_promotions(promotions_df)))
    assert set(estimates) == set(counts) - {"Nearly"}
    assert all(
        abs(estimate - counts[title]) <= 100 for title, estimate in estimates.items()
    )
