"""Independent DuckDB statements of the reports on issues, stars, related repositories, deliveries and audits.

Like those of ``duckdb_sql``, whose typed documents they start from.
"""

from __future__ import annotations

from commitlake.operators.duckdb_sql import _SILVER, _SILVER_TEMPLATE, AS_OF, LANDED_LINES

_ALL_HISTORY = _SILVER_TEMPLATE.replace(
    "{source}", "(SELECT event_data, event_time FROM raw_events UNION ALL SELECT event_data, event_time FROM older_events)"
)
_PLAUSIBLE = f"created_at BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND {AS_OF}"

ISSUE_FIRST_RESPONSE_SQL = _ALL_HISTORY + f"""
, known AS (
  SELECT *, TRY_CAST(json_extract_string(event_data, '$.payload.number') AS BIGINT) AS number,
         TRY_CAST(json_extract_string(event_data, '$.payload.issue.number') AS BIGINT) AS commented
  FROM typed WHERE repo_id IS NOT NULL AND user_id IS NOT NULL AND {_PLAUSIBLE}
), opened AS (
  SELECT DISTINCT ON (repo_id, number) repo_id, number, created_at AS opened_at, user_id AS opened_by
  FROM known WHERE event_type = 'IssuesEvent' AND action = 'opened' AND number IS NOT NULL
  ORDER BY repo_id, number, created_at, user_id
)
SELECT o.repo_id, o.number AS issue_number, o.opened_at, o.opened_by, min(k.created_at) AS first_response_at,
       date_diff('microsecond', o.opened_at, min(k.created_at)) / 3600000000.0 AS hours_to_response
FROM opened o LEFT JOIN known k
  ON k.event_type = 'IssueCommentEvent' AND k.action = 'created' AND k.repo_id = o.repo_id AND k.commented = o.number
  AND k.user_id <> o.opened_by AND k.created_at >= o.opened_at
GROUP BY o.repo_id, o.number, o.opened_at, o.opened_by
"""

STAR_GROWTH_SQL = _ALL_HISTORY + f"""
, stars AS (
  SELECT repo_id, user_id, CAST(date_trunc('week', min(created_at)) AS DATE) AS week
  FROM typed WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND user_id IS NOT NULL AND {_PLAUSIBLE}
  GROUP BY repo_id, user_id
), last_names AS (
  SELECT DISTINCT ON (repo_id) repo_id, full_name
  FROM typed WHERE repo_id IS NOT NULL AND regexp_full_match(full_name, '[^/]+/[^/]+') AND {_PLAUSIBLE}
  ORDER BY repo_id, created_at DESC, full_name
), weeks AS (
  SELECT repo_id, CAST(unnest(generate_series(CAST(min(week) AS TIMESTAMP), CAST(date_trunc('week', {AS_OF}) AS TIMESTAMP), INTERVAL 7 DAYS)) AS DATE) AS week
  FROM stars GROUP BY repo_id
), counted AS (
  SELECT w.repo_id, w.week, count(s.user_id) AS new_stars
  FROM weeks w LEFT JOIN stars s ON s.repo_id = w.repo_id AND s.week = w.week GROUP BY ALL
)
SELECT c.repo_id, c.week, n.full_name, c.new_stars,
       CAST(sum(c.new_stars) OVER (PARTITION BY c.repo_id ORDER BY c.week) AS BIGINT) AS total_stars,
       c.new_stars - coalesce(lag(c.new_stars) OVER (PARTITION BY c.repo_id ORDER BY c.week), 0) AS change
FROM counted c LEFT JOIN last_names n ON n.repo_id = c.repo_id
"""

RELATED_REPOSITORIES_SQL = _SILVER + """
, people AS (
  SELECT DISTINCT repo_id, user_id FROM typed
  WHERE repo_id IS NOT NULL AND user_id IS NOT NULL
    AND user_id NOT IN (SELECT user_id FROM typed WHERE user_id IS NOT NULL AND ends_with(user_login, '[bot]'))
), sizes AS (
  SELECT repo_id, count(*) AS size FROM people GROUP BY repo_id
), pairs AS (
  SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS shared_people
  FROM people a JOIN people b ON a.user_id = b.user_id AND a.repo_id <> b.repo_id GROUP BY ALL
), compared AS (
  SELECT p.*, CAST(shared_people AS DOUBLE) / (a.size + b.size - shared_people) AS similarity
  FROM pairs p JOIN sizes a ON a.repo_id = p.repo_id JOIN sizes b ON b.repo_id = p.related_repo_id
)
SELECT repo_id, row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, shared_people DESC, related_repo_id) AS rank,
       related_repo_id, shared_people, similarity
FROM compared QUALIFY rank <= 10
"""

ARCHIVE_DELIVERY_REPORT_SQL = r"""
WITH files AS (
  SELECT file_name, min(received_at) AS arrived, count(DISTINCT received_at) - 1 AS repeats,
         TRY_CAST(regexp_replace(file_name, '^(\d{4}-\d{2}-\d{2})-(\d{1,2})(\D.*)?$', '\1 \2:00:00') AS TIMESTAMP) AS archive_hour
  FROM archive_lines GROUP BY file_name
), landed AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE NOT CASE WHEN json_valid(event_data) THEN json_type(event_data) = 'OBJECT' ELSE false END) AS invalid
  FROM """ + LANDED_LINES + """ l GROUP BY file_name
), hours AS (
  SELECT unnest(generate_series(min(archive_hour), max(archive_hour), INTERVAL 1 HOUR)) AS archive_hour FROM files
)
SELECT h.archive_hour, count(f.file_name) AS files, CAST(coalesce(sum(f.repeats), 0) AS BIGINT) AS repeat_deliveries, max(f.arrived) AS complete_at,
       date_diff('microsecond', h.archive_hour + INTERVAL 1 HOUR, max(f.arrived)) / 3600000000.0 AS delay_hours,
       CAST(coalesce(sum(l.lines), 0) AS BIGINT) AS landed_lines, CAST(coalesce(sum(l.invalid), 0) AS BIGINT) AS invalid_lines
FROM hours h LEFT JOIN files f ON f.archive_hour = h.archive_hour LEFT JOIN landed l ON l.file_name = f.file_name
GROUP BY h.archive_hour
"""

AUDIT_STORED_CONTRIBUTIONS_SQL = _ALL_HISTORY + """
, rebuilt AS (
  SELECT user_id, user_login, count(DISTINCT event_id) AS total, count(DISTINCT repo_id) AS repos, min(created_at) AS first_at, max(created_at) AS last_at
  FROM pushes
  WHERE user_id IS NOT NULL AND user_login IS NOT NULL AND event_id IS NOT NULL AND repo_id IS NOT NULL
    AND created_at <= (SELECT coalesce(max(last_contribution_date), TIMESTAMP '9999-01-01') FROM prior_contributions)
  GROUP BY user_id, user_login
), stored AS (
  SELECT DISTINCT ON (user_id, user_login) * FROM prior_contributions ORDER BY user_id, user_login, updated_at DESC
), compared AS (
  SELECT coalesce(s.user_id, r.user_id) AS user_id, coalesce(s.user_login, r.user_login) AS user_login,
         s.user_id IS NOT NULL AS is_stored, r.user_id IS NOT NULL AS is_rebuilt,
         CASE WHEN s.user_id IS NULL OR r.user_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
           CASE WHEN s.total_contributions IS DISTINCT FROM r.total THEN 'total_contributions' END,
           CASE WHEN s.repos_contributed_to IS DISTINCT FROM r.repos THEN 'repos_contributed_to' END,
           CASE WHEN s.first_contribution_date IS DISTINCT FROM r.first_at THEN 'first_contribution_date' END,
           CASE WHEN s.last_contribution_date IS DISTINCT FROM r.last_at THEN 'last_contribution_date' END], lambda c: c IS NOT NULL) END AS different_columns,
         s.total_contributions AS stored_contributions, r.total AS rebuilt_contributions
  FROM stored s FULL JOIN rebuilt r ON s.user_id = r.user_id AND s.user_login = r.user_login
)
SELECT user_id, user_login,
       CASE WHEN NOT is_rebuilt THEN 'stored_only' WHEN NOT is_stored THEN 'rebuilt_only' WHEN len(different_columns) = 0 THEN 'equal' ELSE 'different' END AS status,
       different_columns, stored_contributions, rebuilt_contributions
FROM compared
"""

REPORTS_SQL = {
    "issue_first_response": ISSUE_FIRST_RESPONSE_SQL,
    "star_growth": STAR_GROWTH_SQL,
    "related_repositories": RELATED_REPOSITORIES_SQL,
    "archive_delivery_report": ARCHIVE_DELIVERY_REPORT_SQL,
    "audit_stored_contributions": AUDIT_STORED_CONTRIBUTIONS_SQL,
}
