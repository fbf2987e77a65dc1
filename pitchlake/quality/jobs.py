"""Data quality jobs that read from the input directory `data_dir`.

Jobs that write take the lake root as `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchlake.concurrency import run_concurrently
from pitchlake.entities import (
    APPEARANCES,
    CLUB_GAME_SIDES,
    CLUB_GAMES,
    CLUBS,
    ENTITIES,
    GAME_EVENTS,
    GAME_LINEUPS,
    GAMES,
    PLAYERS,
    TRANSFERS,
)
from pitchlake.operators.cleaning import clean, filter_incomplete_rows
from pitchlake.plans.incremental import parse_change_records
from pitchlake.plans.stage import NULL_KEYS, replay_rejects, stage_if_missing
from pitchlake.quality import audits, deliveries, profiles, rejects
from pitchlake.scratch import materialize
from pitchlake.sources.csv_headers import read_in_any_layout, read_in_declared_layout
from pitchlake.sources.csv_records import (
    MALFORMED_SCHEMA,
    find_malformed_records,
    read_records,
)
from pitchlake.sources.csv_schemas import detect_columns
from pitchlake.sources.lake import Lake
from pitchlake.sources.raw import read_raw, read_raw_tables, read_staged

REPAIRED, UNREPAIRED = "repaired", "unrepaired"


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each entity's column names and types from the delivered CSV files."""
    return detect_columns(read_records(spark, data_dir))


def delivery_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each delivered file against the declared schema."""
    return deliveries.audit_headers(read_in_any_layout(spark, data_dir))


def game_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the old and new values of staged game fields that the deliveries would overwrite."""
    changes = parse_change_records(
        read_in_declared_layout(spark, data_dir, GAMES), GAMES
    )
    return deliveries.find_overwritten_values(
        read_staged(spark, data_dir, GAMES), changes, GAMES
    )


def csv_malformed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed CSV records and list the file, position and error of each."""
    errors = Lake(spark, output_dir).errors("deliveries", "malformed", MALFORMED_SCHEMA)
    errors.replace(find_malformed_records(read_records(spark, data_dir)))
    return errors.read().drop("delivered_on", "body")


def quarantine_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lineup rows that staging rejects for null keys, with the null column names."""
    return rejects.find_null_key_rejects(
        read_raw(spark, data_dir, GAME_LINEUPS), GAME_LINEUPS
    )


def quarantine_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate appearances that staging drops, classified as copies or conflicts."""
    return rejects.find_duplicate_rejects(
        read_raw(spark, data_dir, APPEARANCES), APPEARANCES
    )


def reject_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the game events with null keys to CSV and read them back for replay."""
    errors = Lake(spark, output_dir).rejects(GAME_EVENTS, NULL_KEYS)
    errors.replace(
        filter_incomplete_rows(read_raw(spark, data_dir, GAME_EVENTS), GAME_EVENTS)
    )
    return errors.read()


def repair_rejected_appearances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill keys of quarantined appearances; write repaired and unrepaired rows separately."""
    lake = Lake(spark, output_dir)
    repair_results = materialize(
        rejects.repair_appearances(
            filter_incomplete_rows(read_raw(spark, data_dir, APPEARANCES), APPEARANCES),
            read_staged(spark, data_dir, GAMES, up_to="competition_id"),
            read_staged(spark, data_dir, GAME_LINEUPS, up_to="player_id"),
        )
    )

    def write_rejects(kind: str, condition: str) -> int:
        return lake.rejects(APPEARANCES, kind).replace(
            repair_results.filter(condition).drop("repaired")
        )

    run_concurrently(
        spark,
        [
            lambda: write_rejects(REPAIRED, "repaired"),
            lambda: write_rejects(UNREPAIRED, "NOT repaired"),
        ],
    )
    return repair_results.select(*APPEARANCES.required, "repaired")


def replay_repaired_appearances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair quarantined appearances and insert those with a new id into the stage table."""
    lake = Lake(spark, output_dir)
    stage = partial(stage_if_missing, lake, data_dir, [APPEARANCES])
    repair = partial(repair_rejected_appearances, spark, data_dir, lake.root)
    run_concurrently(spark, [stage, repair])
    replay_rejects(lake, APPEARANCES, lake.rejects(APPEARANCES, REPAIRED).read())
    return lake.stage(APPEARANCES).read()


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that staging accepts and rejects for each entity."""
    return profiles.count_rejects(read_raw_tables(spark, data_dir, ENTITIES))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the ten raw tables."""
    return profiles.profile_columns(read_raw_tables(spark, data_dir, ENTITIES))


def default_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of values in each stage column that are filled with a default."""
    with_defaults = [entity for entity in ENTITIES if entity.defaults]
    return profiles.count_default_fills(read_raw_tables(spark, data_dir, with_defaults))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys among the game, club and player ids in the raw lineups."""
    lineups = read_raw(spark, data_dir, GAME_LINEUPS)
    return profiles.find_hot_keys(lineups, ["game_id", "club_id", "player_id"])


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows whose foreign keys have no matching parent row."""
    entities = dict.fromkeys(
        e for fk in audits.FOREIGN_KEYS for e in (fk.entity, fk.parent)
    )
    # All foreign keys are required columns, which come first in the schema.
    readers = [
        partial(read_staged, spark, data_dir, e, up_to=e.required[-1]) for e in entities
    ]
    return audits.count_orphan_keys(
        dict(zip(entities, run_concurrently(spark, readers), strict=True))
    )


def transfer_name_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which club names in transfers are unmatched or ambiguous."""
    return audits.audit_club_name_matches(
        read_staged(spark, data_dir, TRANSFERS),
        read_staged(spark, data_dir, CLUBS, up_to="name"),
    )


def transfer_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose selling club differs from the club the player last joined."""
    return audits.find_transfer_chain_gaps(read_staged(spark, data_dir, TRANSFERS))


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each score with goal events, player goals and club game records."""
    return audits.reconcile_scores(
        read_staged(spark, data_dir, GAMES, up_to="away_club_goals"),
        read_staged(spark, data_dir, GAME_EVENTS, up_to="event_type"),
        read_staged(spark, data_dir, APPEARANCES, up_to="goals"),
        clean(
            read_raw(spark, data_dir, CLUB_GAMES), CLUB_GAME_SIDES, up_to="own_goals"
        ),
    )


def lineup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each club's lineup for each game."""
    return audits.validate_lineups(read_staged(spark, data_dir, GAME_LINEUPS))


def duplicate_player_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of player ids that may refer to the same person."""
    return audits.find_duplicate_players(
        read_staged(spark, data_dir, PLAYERS, up_to="date_of_birth")
    )
