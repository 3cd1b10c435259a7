"""Reports on effective rights, embargo expiry and rights conflicts in the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from fondsmith.functions.faults import HAS_VALID_RIGHTS
from fondsmith.functions.identifiers import link_target
from fondsmith.functions.rights import (
    act_end_date,
    flatten_acts,
    has_not_ended,
    is_in_effect,
    statement_end_date,
)
from fondsmith.functions.times import date_literal
from fondsmith.functions.values import size_or_zero, array_or_empty, struct_expr
from fondsmith.operators.frames import lookup_join, project, summarise, union
from fondsmith.plans.judging import FROM_INTAKE
from fondsmith.settings import DEFAULTS, Settings
from fondsmith.sources.archive import Archive, InputDir

_SOURCE_ACTS = flatten_acts("rights_statements")


def rights_in_force(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rights decision for each package and act as of the run date.

    Intake packages use their transfer's rights, and other packages use their own. Records with
    invalid rights are excluded. Any `disallow` takes precedence.
    """
    archive = Archive(spark, input_dir)
    run_date = date_literal(settings.day)
    direct_packages = archive.packages.filter(f"NOT {FROM_INTAKE}")
    intake_packages = project(
        archive.packages.filter(FROM_INTAKE),
        "identifier",
        url=link_target("identifiers.aurora_package", settings.intake_url),
    )
    transfers = _get_effective_acts(archive.transfers, "url", run_date).dropDuplicates(
        ["url"]
    )
    return union(
        _aggregate_decisions(
            _get_effective_acts(direct_packages, "identifier", run_date), "identifier"
        ),
        lookup_join(
            intake_packages, _aggregate_decisions(transfers, "url"), "url", "inner"
        ).drop("url"),
    )


def embargo_expiry_calendar(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count embargoed transfers by donor organization and release year.

    A transfer is released when its last ban on publishing or disseminating ends. The year is
    null for indefinite embargoes.
    """
    embargoes = f"""
        filter({_SOURCE_ACTS}, granted ->
            granted.act IN ('publish', 'disseminate')
            AND granted.grant_restriction = 'disallow'
            AND {has_not_ended("granted", date_literal(settings.day))})"""
    transfers = project(
        Archive(spark, input_dir).transfers.filter(HAS_VALID_RIGHTS),
        "url",
        organization="metadata.source_organization",
        ends=f"transform({embargoes}, embargo -> {act_end_date('embargo')})",
    )
    releases = project(
        transfers.filter("array_size(ends) > 0"),
        "url",
        "organization",
        release="if(exists(ends, day -> day IS NULL), NULL, try_cast(array_max(ends) AS DATE))",
    ).distinct()
    yearly_counts = summarise(
        project(releases, "*", release_year="year(release)"),
        "organization",
        "release_year",
        transfers="count(*)",
        first_release="min(release)",
    )
    # Each window partition has one row per year, regardless of the organization's transfer count.
    running_total = "sum(transfers) OVER (PARTITION BY organization ORDER BY release_year NULLS LAST)"
    return project(
        yearly_counts,
        "*",
        released_so_far=f"if(release_year IS NULL, NULL, {running_total})",
    )


def published_despite_restriction(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find published digital objects whose package or archival object disallows publishing.

    This can happen because cataloguing publishes based on origin alone, without checking rights.
    """
    archive = Archive(spark, input_dir)

    def count_restrictions(acts: str, act_field: str, restriction_field: str) -> str:
        disallows_publish = (
            f"ban.{act_field} = 'publish' AND ban.{restriction_field} = 'disallow'"
        )
        is_active = is_in_effect("ban", date_literal(settings.day))
        return size_or_zero(
            f"filter({acts}, ban -> {disallows_publish} AND {is_active})"
        )

    restricted_objects = project(
        archive.archival_objects,
        record_key="uri",
        bans=count_restrictions(
            flatten_acts("rights_statements", "acts"), "act_type", "restriction"
        ),
    ).filter("bans > 0")
    restricted_packages = project(
        archive.packages,
        record_key="identifier",
        bans=count_restrictions(_SOURCE_ACTS, "act", "grant_restriction"),
    ).filter("bans > 0")
    published = archive.digital_objects.filter("publish")
    holdings = project(archive.holdings, record_key="uri", uri="ref")
    restricted_holdings = lookup_join(
        holdings, restricted_objects, "record_key", "inner"
    )
    object_violations = lookup_join(
        restricted_holdings, published.select("uri"), "uri", "inner"
    )
    published_keys = project(published, "uri", record_key="digital_object_id")
    package_violations = lookup_join(
        published_keys, restricted_packages, "record_key", "inner"
    )
    return union(
        project(object_violations, "*", source="'archival_object'"),
        project(package_violations, "*", source="'package'"),
    ).selectExpr("uri", "source", "record_key", "bigint(bans) AS bans")


def rights_divergence(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag accessions whose transfers have differing rights.

    An accession's group shows the rights of only one transfer. Rights are compared by basis,
    dates and acts, ignoring order, duplicates and notes.
    """
    archive = Archive(spark, input_dir)
    digest = _rights_digest("rights_statements")
    transfers = project(
        archive.transfers.filter(HAS_VALID_RIGHTS),
        "url",
        accession_url=link_target("accession", settings.intake_url),
        profile=digest,
    ).distinct()
    digest_counts = summarise(
        transfers,
        "accession_url",
        "profile",
        transfers="count(*)",
        first_url="min(url)",
    )
    accessions = project(
        archive.accessions.filter(HAS_VALID_RIGHTS),
        accession_url="url",
        own_profile=digest,
    )
    return summarise(
        lookup_join(digest_counts, accessions, "accession_url", "inner"),
        "accession_url",
        transfers="sum(transfers)",
        profiles="count(*)",
        differing="sum(if(profile = own_profile, 0, transfers))",
        first_differing="min(first_url) FILTER (WHERE profile <> own_profile)",
    )


def _get_effective_acts(df: DataFrame, key: str, run_date: str) -> DataFrame:
    active_acts = (
        f"filter({_SOURCE_ACTS}, granted -> {is_in_effect('granted', run_date)})"
    )
    act_struct = struct_expr(
        act="held.act", restriction="held.grant_restriction", ends=act_end_date("held")
    )
    return project(
        df.filter(HAS_VALID_RIGHTS),
        key,
        acts=f"transform({active_acts}, held -> {act_struct})",
    )


def _aggregate_decisions(df: DataFrame, key: str) -> DataFrame:
    is_disallowed = "restriction = 'disallow'"
    is_allowed = "restriction = 'allow'"
    return summarise(
        df.selectExpr(key, "inline(acts)"),
        key,
        "act",
        acts="count(*)",
        decision=f"""
            CASE WHEN bool_or({is_disallowed}) THEN 'disallow'
                 WHEN bool_and({is_allowed}) THEN 'allow'
                 ELSE 'conditional' END""",
        conflict=f"bool_or({is_disallowed}) AND bool_or({is_allowed})",
        blocked_until=f"""if(
            bool_or({is_disallowed} AND ends IS NULL),
            NULL,
            max(date(ends)) FILTER (WHERE {is_disallowed}))""",
    )


def _rights_digest(rights: str) -> str:
    """Build a SHA-256 hash of rights statements and their acts, ignoring order and duplicates."""

    def to_sorted_set(items: str, lambda_var: str, item_expr: str) -> str:
        return f"sort_array(array_distinct(transform({items}, {lambda_var} -> to_json({item_expr}))))"

    act = struct_expr(
        act="granted.act",
        restriction="granted.grant_restriction",
        starts="granted.start_date",
        ends=act_end_date("granted"),
    )
    statement = struct_expr(
        basis="lower(statement.rights_basis)",
        starts="statement.start_date",
        ends=statement_end_date("statement"),
        acts=to_sorted_set("statement.rights_granted", "granted", act),
    )
    return f"unhex(sha2(to_json({to_sorted_set(array_or_empty(rights), 'statement', statement)}), 256))"
