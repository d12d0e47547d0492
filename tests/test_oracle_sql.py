"""Each query against its oracle SQL in DuckDB, on a scale folder and the odd-rows copy."""

import pytest

from papertrail.plans import activity as A
from papertrail.plans import catalog as C
from papertrail.plans import dependencies as D
from papertrail.plans import papers as P
from papertrail.plans import quality as Q
from papertrail.plans import timelines as T
from tests.oracle import assert_same_rows

CASES = {
    "papers_in_window": (P.papers_in_window, P.PAPERS_IN_WINDOW_SQL),
    "github_links": (P.github_links, P.GITHUB_LINKS_SQL),
    "join_paper_links": (P.join_paper_links, P.JOIN_PAPER_LINKS_SQL),
    "left_join_links": (P.left_join_links, P.LEFT_JOIN_LINKS_SQL),
    "link_repo_keys": (P.link_repo_keys, P.LINK_REPO_KEYS_SQL),
    "by_conference": (P.by_conference, P.BY_CONFERENCE_SQL),
    "monthly_paper_with_repo_ratio": (P.monthly_paper_with_repo_ratio, P.MONTHLY_PAPER_WITH_REPO_RATIO_SQL),
    "venue_code_coverage": (P.venue_code_coverage, P.VENUE_CODE_COVERAGE_SQL),
    "top_github_paper_publishers": (P.top_github_paper_publishers, P.TOP_GITHUB_PAPER_PUBLISHERS_SQL),
    "shared_repositories": (P.shared_repositories, P.SHARED_REPOSITORIES_SQL),
    "check_required_columns": (Q.check_required_columns, Q.CHECK_REQUIRED_COLUMNS_SQL),
    "duplicate_papers": (Q.duplicate_papers, Q.DUPLICATE_PAPERS_SQL),
    "duplicate_links": (Q.duplicate_links, Q.DUPLICATE_LINKS_SQL),
    "orphan_links": (Q.orphan_links, Q.ORPHAN_LINKS_SQL),
    "invalid_paper_dates": (Q.invalid_paper_dates, Q.INVALID_PAPER_DATES_SQL),
    "malformed_repo_urls": (Q.malformed_repo_urls, Q.MALFORMED_REPO_URLS_SQL),
    "github_link_share": (Q.github_link_share, Q.GITHUB_LINK_SHARE_SQL),
    "duplicate_events": (Q.duplicate_events, Q.DUPLICATE_EVENTS_SQL),
    "shard_lateness": (Q.shard_lateness, Q.SHARD_LATENESS_SQL),
    "link_spelling_mismatches": (Q.link_spelling_mismatches, Q.LINK_SPELLING_MISMATCHES_SQL),
    "link_resolution_funnel": (Q.link_resolution_funnel, Q.LINK_RESOLUTION_FUNNEL_SQL),
    "decode_file_payload": (D.decode_file_payload, D.DECODE_FILE_PAYLOAD_SQL),
    "resolve_manifest": (D.resolve_manifest, D.RESOLVE_MANIFEST_SQL),
    "requirements_deps": (D.requirements_deps, D.REQUIREMENTS_DEPS_SQL),
    "requirements_deps_normalized": (D.requirements_deps_normalized, D.REQUIREMENTS_DEPS_NORMALIZED_SQL),
    "pyproject_deps": (D.pyproject_deps, D.PYPROJECT_DEPS_SQL),
    "extract_dependencies": (D.extract_dependencies, D.EXTRACT_DEPENDENCIES_SQL),
    "dl_framework_counts": (D.dl_framework_counts, D.DL_FRAMEWORK_COUNTS_SQL),
    "dl_framework_repo_counts": (D.dl_framework_repo_counts, D.DL_FRAMEWORK_REPO_COUNTS_SQL),
    "top_libs_in_research": (D.top_libs_in_research, D.TOP_LIBS_IN_RESEARCH_SQL),
    "top_libs_distinct_repos": (D.top_libs_distinct_repos, D.TOP_LIBS_DISTINCT_REPOS_SQL),
    "top_libs_normalized": (D.top_libs_normalized, D.TOP_LIBS_NORMALIZED_SQL),
    "deps_per_repo": (D.deps_per_repo, D.DEPS_PER_REPO_SQL),
    "dependency_pairs": (D.dependency_pairs, D.DEPENDENCY_PAIRS_SQL),
    "unresolved_manifests": (D.unresolved_manifests, D.UNRESOLVED_MANIFESTS_SQL),
    "framework_papers_by_month": (D.framework_papers_by_month, D.FRAMEWORK_PAPERS_BY_MONTH_SQL),
    "pending_links": (D.pending_links, D.PENDING_LINKS_SQL),
    "framework_share_by_year": (D.framework_share_by_year, D.FRAMEWORK_SHARE_BY_YEAR_SQL),
    "push_events_day": (A.push_events_day, A.PUSH_EVENTS_DAY_SQL),
    "push_events_year": (A.push_events_year, A.PUSH_EVENTS_YEAR_SQL),
    "match_activity": (A.match_activity, A.MATCH_ACTIVITY_SQL),
    "match_activity_distinct": (A.match_activity_distinct, A.MATCH_ACTIVITY_DISTINCT_SQL),
    "repo_actions": (A.repo_actions, A.REPO_ACTIONS_SQL),
    "repo_actions_distinct_pushes": (A.repo_actions_distinct_pushes, A.REPO_ACTIONS_DISTINCT_PUSHES_SQL),
    "repo_activity_summary": (A.repo_activity_summary, A.REPO_ACTIVITY_SUMMARY_SQL),
    "monthly_active_repositories": (A.monthly_active_repositories, A.MONTHLY_ACTIVE_REPOSITORIES_SQL),
    "first_push_after_publication": (A.first_push_after_publication, A.FIRST_PUSH_AFTER_PUBLICATION_SQL),
    "stale_repositories": (A.stale_repositories, A.STALE_REPOSITORIES_SQL),
    "top_active_repos_by_year": (A.top_active_repos_by_year, A.TOP_ACTIVE_REPOS_BY_YEAR_SQL),
    "owner_activity": (A.owner_activity, A.OWNER_ACTIVITY_SQL),
    "framework_push_months": (A.framework_push_months, A.FRAMEWORK_PUSH_MONTHS_SQL),
    "heavy_pushed_repos": (A.heavy_pushed_repos, A.HEAVY_PUSHED_REPOS_SQL),
    "paper_code_catalog": (C.paper_code_catalog, C.PAPER_CODE_CATALOG_SQL),
    "activity_around_publication": (T.activity_around_publication, T.ACTIVITY_AROUND_PUBLICATION_SQL),
    "contributor_retention": (T.contributor_retention, T.CONTRIBUTOR_RETENTION_SQL),
    "paper_code_latency": (T.paper_code_latency, T.PAPER_CODE_LATENCY_SQL),
    "dependency_changes": (T.dependency_changes, T.DEPENDENCY_CHANGES_SQL),
    "package_adoption": (T.package_adoption, T.PACKAGE_ADOPTION_SQL),
    "repo_engagement": (A.repo_engagement, A.REPO_ENGAGEMENT_SQL),
}

# Queries whose row order is part of the result.
ORDERED = {
    "by_conference",
    "monthly_paper_with_repo_ratio",
    "top_github_paper_publishers",
    "top_libs_in_research",
    "top_libs_distinct_repos",
    "top_libs_normalized",
    "repo_actions",
    "repo_actions_distinct_pushes",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), sf001, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_sql_on_odd_rows(spark, odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd), odd, sql, ordered=name in ORDERED)
