"""Independent DuckDB statements of what several models return.

They run over the input tables registered as views under their own names
(``raw_events``, ``prior_contributions``) and are written directly from the
model definitions, without the Spark code, so tests can compare the two.
``AS_OF`` is the fixed build timestamp the jobs use.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2024-03-31 12:00:00'"

# Typed pushes, forks and the merged feed over a bronze-shaped source
# (event_data, event_time), shared by the statements below.
_SILVER_TEMPLATE = r"""
WITH docs AS (
  SELECT event_data, event_time
  FROM {source}
  WHERE json_valid(event_data) AND json_type(event_data) = 'OBJECT'
), typed AS (
  SELECT
    event_data,
    json_extract_string(event_data, '$.id') AS event_id,
    json_extract(event_data, '$.id') IS NOT NULL AS has_id,
    json_extract_string(event_data, '$.type') AS event_type,
    json_extract_string(event_data, '$.public') AS public_text,
    json_extract_string(event_data, '$.created_at') AS created_text,
    CASE WHEN regexp_matches(json_extract_string(event_data, '$.created_at'),
                             '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$')
         THEN TRY_CAST(regexp_extract(json_extract_string(event_data, '$.created_at'),
                             '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$', 1) AS TIMESTAMP)
    END AS created_at,
    TRY_CAST(json_extract_string(event_data, '$.actor.id') AS BIGINT) AS user_id,
    json_extract_string(event_data, '$.actor.login') AS user_login,
    json_extract_string(event_data, '$.actor.display_login') AS display_login,
    json_extract_string(event_data, '$.actor.avatar_url') AS avatar_url,
    TRY_CAST(json_extract_string(event_data, '$.repo.id') AS BIGINT) AS repo_id,
    json_extract_string(event_data, '$.repo.name') AS full_name,
    json_extract_string(event_data, '$.payload.push_id') AS push_id_text,
    json_extract_string(event_data, '$.payload.repository_id') AS repository_id_text,
    json_extract_string(event_data, '$.payload.ref') AS ref,
    json_extract_string(event_data, '$.payload.head') AS head,
    json_extract_string(event_data, '$.payload.before') AS before_sha,
    json_extract_string(event_data, '$.payload.size') AS size_text,
    json_extract_string(event_data, '$.payload.distinct_size') AS distinct_size_text,
    json_extract(event_data, '$.payload.commits') AS commits,
    TRY_CAST(json_extract_string(event_data, '$.payload.forkee.id') AS BIGINT) AS forkee_id,
    json_extract_string(event_data, '$.payload.forkee.full_name') AS forkee_full_name,
    json_extract_string(event_data, '$.actor.id') AS actor_id_text,
    json_extract_string(event_data, '$.payload.action') AS action,
    json_extract_string(event_data, '$.payload.pull_request.merged') AS pr_merged_nested,
    json_extract_string(event_data, '$.payload.issue.labels[*].name') AS label_names,
    json_type(event_data, '$.payload.issue.labels') AS labels_type,
    event_time
  FROM docs
), pushes AS (
  SELECT
    event_id, event_type, public_text, created_at, user_id, user_login, display_login, avatar_url, repo_id,
    CASE WHEN full_name IS NULL THEN NULL ELSE coalesce(split_part(full_name, '/', 1), '') END AS repo_owner,
    CASE WHEN full_name IS NULL THEN NULL ELSE coalesce(split_part(full_name, '/', 2), '') END AS repo_name,
    push_id_text, repository_id_text, ref,
    replace(ref, 'refs/heads/', '') AS branch_name,
    head, before_sha, size_text, distinct_size_text, CAST(commits AS VARCHAR) AS commits_text,
    json_array_length(commits) AS number_of_commits,
    count(*) AS copies
  FROM typed
  WHERE event_type = 'PushEvent' AND has_id AND json_type(commits) = 'ARRAY' AND json_array_length(commits) > 0
  GROUP BY ALL
), forks AS (
  SELECT event_id, event_type, public_text, created_at, user_id, user_login, display_login, repo_id, full_name AS original_repo,
         CASE WHEN full_name IS NULL THEN NULL ELSE coalesce(split_part(full_name, '/', 1), '') END AS repo_owner,
         CASE WHEN full_name IS NULL THEN NULL ELSE coalesce(split_part(full_name, '/', 2), '') END AS repo_name,
         forkee_id, forkee_full_name
  FROM typed
  WHERE event_type = 'ForkEvent' AND has_id
), push_commit_rows AS (
  SELECT p.event_id, p.created_at, p.user_login, p.repo_owner, p.repo_name, p.branch_name,
         TRY_CAST(p.push_id_text AS BIGINT) AS push_id, p.user_id, p.repo_id,
         json_extract_string(c.value, '$.sha') AS commit_sha,
         json_extract_string(c.value, '$.message') AS commit_message,
         json_extract_string(c.value, '$.author.email') AS author_email,
         json_extract_string(c.value, '$.author.name') AS author_name,
         json_extract_string(c.value, '$.url') AS commit_url,
         CASE json_extract_string(c.value, '$.distinct') WHEN 'true' THEN true WHEN 'false' THEN false END AS is_distinct_commit
  FROM pushes p, json_each(p.commits_text) c
), merged AS (
  SELECT event_id, created_at AS event_created_at, user_login, repo_name, branch_name,
         'Push' AS activity_type, CAST(count(DISTINCT commit_sha) AS BIGINT) AS metric_value, repo_owner
  FROM push_commit_rows
  WHERE event_id IS NOT NULL AND created_at IS NOT NULL AND user_login IS NOT NULL
  GROUP BY event_id, created_at, user_login, repo_name, branch_name, repo_owner
  UNION ALL
  SELECT event_id, created_at, user_login, repo_name, NULL, 'Fork', 1, repo_owner
  FROM forks
  WHERE event_id IS NOT NULL AND created_at IS NOT NULL AND user_login IS NOT NULL
)
"""

# Archive lines as one uninterrupted landing appends them: each file from its
# earliest delivery, lines blank after removing spaces, tabs and carriage returns skipped.
LANDED_LINES = r"""(
  SELECT a.file_name, a.line_no, a.line AS event_data, a.received_at AS event_time
  FROM archive_lines a
  JOIN (SELECT file_name, min(received_at) AS received_at FROM archive_lines GROUP BY file_name) e
    ON a.file_name = e.file_name AND a.received_at = e.received_at
  WHERE regexp_replace(a.line, '[ \t\r]', '', 'g') <> ''
)"""

_SILVER = _SILVER_TEMPLATE.replace("{source}", "raw_events")
_LANDED_SILVER = _SILVER_TEMPLATE.replace("{source}", LANDED_LINES)

DAILY_ACTIVITY_SQL = _SILVER + f"""
SELECT CAST(event_created_at AS DATE) AS activity_date, repo_name,
       CAST(count(DISTINCT event_id) AS BIGINT) AS total_events,
       CAST(count(DISTINCT CASE WHEN activity_type = 'Push' THEN event_id END) AS BIGINT) AS push_events,
       CAST(count(DISTINCT CASE WHEN activity_type = 'Fork' THEN event_id END) AS BIGINT) AS fork_events,
       CAST(count(DISTINCT user_login) AS BIGINT) AS active_users,
       {AS_OF} AS updated_at
FROM merged
WHERE event_created_at IS NOT NULL AND repo_name IS NOT NULL
GROUP BY 1, 2
"""

USER_CONTRIBUTIONS_SQL = _SILVER + f"""
SELECT user_id, user_login,
       CAST(count(DISTINCT event_id) AS BIGINT) AS total_contributions,
       CAST(count(DISTINCT repo_id) AS BIGINT) AS repos_contributed_to,
       min(created_at) AS first_contribution_date,
       max(created_at) AS last_contribution_date,
       {AS_OF} AS updated_at
FROM pushes
WHERE user_id IS NOT NULL AND user_login IS NOT NULL AND event_id IS NOT NULL
  AND repo_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY user_id, user_login
"""

REPO_HEALTH_SQL = _SILVER + """
, per_name AS (
  SELECT repo_name,
         CAST(count(DISTINCT commit_sha) AS BIGINT) AS total_commits,
         CASE WHEN max(created_at) IS NULL THEN NULL
              ELSE greatest(1, date_diff('day', CAST(min(created_at) AS DATE), CAST(max(created_at) AS DATE))) END AS days_active,
         avg(length(commit_message)) AS avg_commit_message_length,
         CAST(count(DISTINCT author_email) AS BIGINT) AS unique_contributors
  FROM push_commit_rows
  WHERE repo_name IS NOT NULL
  GROUP BY repo_name
)
SELECT repo_name, total_commits, CAST(days_active AS BIGINT) AS days_active,
       CAST(total_commits AS DOUBLE) / days_active AS commits_per_day,
       CAST(avg_commit_message_length AS DOUBLE) AS avg_commit_message_length, unique_contributors
FROM per_name
"""

QUALITY_METRICS_SQL = _SILVER + f"""
, per_day AS (
  SELECT date_trunc('day', created_at) AS metric_date,
         count(*) AS total_events,
         CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
         CAST(count(DISTINCT repo_id) AS BIGINT) AS unique_repositories,
         sum(number_of_commits) AS commit_sum,
         0 AS events_without_commits,
         count(*) FILTER (WHERE repo_owner IS NULL OR repo_name IS NULL) AS events_without_repo_info
  FROM pushes
  GROUP BY 1
)
SELECT CAST(metric_date AS TIMESTAMP) AS metric_date, CAST(total_events AS BIGINT) AS total_events,
       unique_users, unique_repositories,
       ((200 * commit_sum + total_events) // (2 * total_events)) / 100.0 AS avg_commits_per_push,
       CAST(events_without_commits AS BIGINT) AS events_without_commits,
       CAST(events_without_repo_info AS BIGINT) AS events_without_repo_info,
       ((200 * 100 * (events_without_commits + events_without_repo_info) + total_events) // (2 * total_events)) / 100.0 AS error_rate,
       CASE WHEN 100 * (events_without_commits + events_without_repo_info) < total_events THEN 'Excellent'
            WHEN 100 * (events_without_commits + events_without_repo_info) < 5 * total_events THEN 'Good'
            WHEN 100 * (events_without_commits + events_without_repo_info) < 10 * total_events THEN 'Fair'
            ELSE 'Poor' END AS quality_rating,
       {AS_OF} AS last_updated
FROM per_day
"""

TEAM_PUSH_CADENCE_SQL = _SILVER + """
, gaps AS (
  SELECT lower(trim(repo_owner)) AS team_key,
         date_diff('hour', date_trunc('hour', created_at),
                   date_trunc('hour', lead(created_at) OVER (PARTITION BY repo_owner ORDER BY created_at))) AS gap
  FROM pushes
  WHERE repo_owner IS NOT NULL AND created_at IS NOT NULL
)
SELECT team_key, CAST(avg(gap) AS DOUBLE) AS avg_hours_between_commits
FROM gaps
GROUP BY team_key
"""

HOURLY_ACTIVITY_PROFILE_SQL = _SILVER + """
SELECT CAST(isodow(created_at) AS BIGINT) AS weekday, CAST(hour(created_at) AS BIGINT) AS hour,
       CAST(count(DISTINCT event_id) AS BIGINT) AS pushes,
       CAST(count(DISTINCT user_id) AS BIGINT) AS pushers,
       CAST(sum(number_of_commits) AS BIGINT) AS commits
FROM pushes
WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""

FRESHNESS_REPORT_SQL = _SILVER + f"""
, agg AS (SELECT max(created_at) AS latest_event_time, CAST(count(*) AS BIGINT) AS total_events FROM pushes)
SELECT latest_event_time, total_events,
       CAST(date_diff('hour', date_trunc('hour', latest_event_time), date_trunc('hour', {AS_OF})) AS BIGINT) AS hours_since_last_event,
       CASE WHEN date_diff('hour', date_trunc('hour', latest_event_time), date_trunc('hour', {AS_OF})) <= 24 THEN 'Fresh'
            WHEN date_diff('hour', date_trunc('hour', latest_event_time), date_trunc('hour', {AS_OF})) <= 48 THEN 'Stale'
            ELSE 'Very Stale' END AS freshness_status,
       CASE WHEN date_diff('hour', date_trunc('hour', latest_event_time), date_trunc('hour', {AS_OF})) <= 24 THEN chr(9989)
            WHEN date_diff('hour', date_trunc('hour', latest_event_time), date_trunc('hour', {AS_OF})) <= 48 THEN chr(9888) || chr(65039)
            ELSE chr(10060) END AS status_icon
FROM agg
"""

REPO_DIMENSION_SQL = _SILVER + f"""
, names AS (
  SELECT DISTINCT repo_id, repo_name, repo_owner FROM pushes
  WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND repo_owner IS NOT NULL
), activity AS (
  SELECT repo_id, min(created_at) AS first_activity_date, max(created_at) AS last_activity_date,
         CAST(count(DISTINCT event_id) AS BIGINT) AS total_events
  FROM pushes WHERE repo_id IS NOT NULL GROUP BY repo_id
), fork_counts AS (
  SELECT original_repo, count(*) AS fork_count FROM forks WHERE original_repo IS NOT NULL GROUP BY original_repo
)
SELECT n.repo_id, n.repo_name, n.repo_owner, a.first_activity_date, a.last_activity_date, a.total_events,
       CAST(coalesce(f.fork_count, 0) AS BIGINT) AS fork_count, {AS_OF} AS updated_at
FROM names n
LEFT JOIN activity a USING (repo_id)
LEFT JOIN fork_counts f ON f.original_repo = n.repo_name
"""

FORK_EVENTS_COUNT_SQL = _SILVER + """
SELECT CAST(count(*) AS BIGINT) AS fork_rows, CAST(count(DISTINCT event_id) AS BIGINT) AS fork_ids FROM forks
"""

_BOOL = "CASE {0} WHEN 'true' THEN true WHEN 'false' THEN false END"

FORK_EVENTS_SQL = _SILVER + f"""
SELECT event_id, event_type, {_BOOL.format('public_text')} AS fork_is_public_event, created_at AS fork_event_created_at,
       user_id AS fork_user_id, user_login AS fork_user_login, display_login AS fork_user_display_login,
       repo_id AS fork_repo_id, original_repo AS fork_original_repo, repo_owner AS fork_repo_owner,
       repo_name AS fork_repo_name, forkee_id AS fork_forkee_id, forkee_full_name AS forked_repo,
       CASE WHEN forkee_full_name IS NULL THEN NULL ELSE split_part(forkee_full_name, '/', 1) END AS forked_repo_owner,
       CASE WHEN forkee_full_name IS NULL THEN NULL ELSE split_part(forkee_full_name, '/', 2) END AS forked_repo_name
FROM forks
"""

PUSH_COMMITS_SQL = _SILVER + """
SELECT event_id, created_at AS push_event_created_at, user_login AS push_user_login, repo_owner AS push_repo_owner,
       repo_name AS push_repo_name, commit_sha, author_name, author_email, commit_message, commit_url,
       is_distinct_commit, branch_name AS push_branch_name, push_id
FROM push_commit_rows
"""

MERGED_EVENTS_SQL = _SILVER + """
SELECT event_id, event_created_at, user_login, repo_name, branch_name, activity_type, metric_value FROM merged
"""

PARTITION_LAYOUT_SQL = _SILVER + """
SELECT event_id, event_created_at, user_login, repo_name, branch_name, activity_type, metric_value,
       CAST(event_created_at AS DATE) AS activity_date
FROM merged
"""

PUSH_COMMIT_POSITIONS_SQL = _SILVER + """
SELECT p.event_id, TRY_CAST(p.push_id_text AS BIGINT) AS push_id, CAST(c.key AS BIGINT) AS position,
       json_extract_string(c.value, '$.sha') AS commit_sha
FROM pushes p, json_each(p.commits_text) c
"""

DAILY_ACTIVITY_BY_FULL_NAME_SQL = _SILVER + f"""
SELECT CAST(event_created_at AS DATE) AS activity_date, repo_owner, repo_name,
       CAST(count(DISTINCT event_id) AS BIGINT) AS total_events,
       CAST(count(DISTINCT CASE WHEN activity_type = 'Push' THEN event_id END) AS BIGINT) AS push_events,
       CAST(count(DISTINCT CASE WHEN activity_type = 'Fork' THEN event_id END) AS BIGINT) AS fork_events,
       CAST(count(DISTINCT user_login) AS BIGINT) AS active_users,
       {AS_OF} AS updated_at
FROM merged
WHERE event_created_at IS NOT NULL AND repo_owner IS NOT NULL AND repo_name IS NOT NULL
GROUP BY 1, 2, 3
"""

REPO_HEALTH_BY_FULL_NAME_SQL = _SILVER + """
, per_name AS (
  SELECT repo_owner, repo_name,
         CAST(count(DISTINCT commit_sha) AS BIGINT) AS total_commits,
         CASE WHEN max(created_at) IS NULL THEN NULL
              ELSE greatest(1, date_diff('day', CAST(min(created_at) AS DATE), CAST(max(created_at) AS DATE))) END AS days_active,
         avg(length(commit_message)) AS avg_commit_message_length,
         CAST(count(DISTINCT author_email) AS BIGINT) AS unique_contributors
  FROM push_commit_rows
  WHERE repo_owner IS NOT NULL AND repo_name IS NOT NULL
  GROUP BY repo_owner, repo_name
)
SELECT repo_owner, repo_name, total_commits, CAST(days_active AS BIGINT) AS days_active,
       CAST(total_commits AS DOUBLE) / days_active AS commits_per_day,
       CAST(avg_commit_message_length AS DOUBLE) AS avg_commit_message_length, unique_contributors
FROM per_name
"""

TEAM_ACTIVITY_EVENT_LEVEL_SQL = _SILVER + """
, events AS (
  SELECT repo_owner AS owner, repo_name AS name, created_at AS ts, user_login AS login, event_id, commit_sha AS sha
  FROM push_commit_rows
  UNION ALL
  SELECT repo_owner, repo_name, created_at, user_login, event_id, NULL FROM forks
)
SELECT lower(trim(owner)) AS team_key, CAST(date_trunc('week', ts) AS DATE) AS activity_week,
       CAST(count(DISTINCT event_id) AS BIGINT) AS total_events,
       CAST(count(DISTINCT login) AS BIGINT) AS active_members,
       CAST(count(DISTINCT CASE WHEN name IS NOT NULL THEN (owner, name) END) AS BIGINT) AS active_repos,
       CAST(count(DISTINCT sha) AS BIGINT) AS total_commits
FROM events WHERE owner IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
"""

CHECK_IS_TIMESTAMP_SQL = _SILVER + """
SELECT event_id, created_text AS event_created_at FROM typed WHERE created_text IS NOT NULL AND created_at IS NULL
"""

CHECK_BRONZE_ROWS_SQL = """
SELECT 'unparsable' AS problem, event_data, event_time FROM raw_events
WHERE NOT (CASE WHEN json_valid(event_data) THEN json_type(event_data) = 'OBJECT' ELSE false END)
UNION ALL
SELECT 'no_event_time', event_data, event_time FROM raw_events WHERE event_time IS NULL
"""

LAND_ARCHIVE_FILES_SQL = "SELECT file_name, line_no, event_data, event_time, " + \
    "CASE WHEN json_valid(event_data) THEN json_type(event_data) = 'OBJECT' ELSE false END AS is_valid_json FROM " + LANDED_LINES + " l"

_LANDED_CONTRIBUTIONS = f"""
, batch AS (
  SELECT user_id, user_login,
         CAST(count(DISTINCT event_id) AS BIGINT) AS total_contributions,
         CAST(count(DISTINCT repo_id) AS BIGINT) AS repos_contributed_to,
         min(created_at) AS first_contribution_date, max(created_at) AS last_contribution_date,
         {AS_OF} AS updated_at
  FROM pushes
  WHERE user_id IS NOT NULL AND user_login IS NOT NULL AND event_id IS NOT NULL AND repo_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY user_id, user_login
)
"""

INCREMENTAL_DELETE_INSERT_SQL = _LANDED_SILVER + _LANDED_CONTRIBUTIONS + """
SELECT * FROM prior_contributions WHERE user_id NOT IN (SELECT user_id FROM batch)
UNION ALL
SELECT * FROM batch
"""

LATE_PUSHES_MISSED_BY_REFRESH_SQL = _LANDED_SILVER + """
, cutoff AS (SELECT max(last_contribution_date) - INTERVAL 24 HOURS AS c FROM prior_contributions)
SELECT event_id, user_id AS push_user_id, created_at AS push_event_created_at,
       CAST(date_diff('hour', date_trunc('hour', created_at), date_trunc('hour', c)) AS BIGINT) AS lateness_hours
FROM pushes, cutoff
WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND created_at < c
"""

INCREMENTAL_BUILD_SQL = _SILVER + f"""
, batch AS (
  SELECT user_id, user_login,
         CAST(count(DISTINCT event_id) AS BIGINT) AS total_contributions,
         CAST(count(DISTINCT repo_id) AS BIGINT) AS repos_contributed_to,
         min(created_at) AS first_contribution_date, max(created_at) AS last_contribution_date,
         {AS_OF} AS updated_at
  FROM pushes
  WHERE user_id IS NOT NULL AND user_login IS NOT NULL AND event_id IS NOT NULL AND repo_id IS NOT NULL
    AND created_at >= (SELECT max(last_contribution_date) FROM prior_contributions) - INTERVAL 24 HOURS
  GROUP BY user_id, user_login
)
SELECT * FROM prior_contributions WHERE user_id NOT IN (SELECT user_id FROM batch)
UNION ALL
SELECT * FROM batch
"""

CONTRIBUTIONS_REFRESH_CORRECTED_SQL = _SILVER + f"""
, q AS (
  SELECT * FROM pushes
  WHERE user_id IS NOT NULL AND user_login IS NOT NULL AND event_id IS NOT NULL AND repo_id IS NOT NULL AND created_at IS NOT NULL
), cutoff AS (
  SELECT least(max(last_contribution_date), {AS_OF}) - INTERVAL 24 HOURS AS c FROM prior_contributions
), affected AS (
  SELECT DISTINCT user_id FROM q, cutoff WHERE c IS NULL OR created_at >= c
), recomputed AS (
  SELECT user_id, user_login,
         CAST(count(DISTINCT event_id) AS BIGINT) AS total_contributions,
         CAST(count(DISTINCT repo_id) AS BIGINT) AS repos_contributed_to,
         min(created_at) AS first_contribution_date, max(created_at) AS last_contribution_date,
         {AS_OF} AS updated_at
  FROM q WHERE user_id IN (SELECT user_id FROM affected)
  GROUP BY user_id, user_login
)
SELECT * FROM prior_contributions WHERE user_id NOT IN (SELECT user_id FROM affected)
UNION ALL
SELECT * FROM recomputed
"""

FORK_NETWORK_ROOTS_SQL = _SILVER.replace("WITH docs", "WITH RECURSIVE docs", 1) + """
, edges AS (
  SELECT forkee_id AS repo_id,
         arg_min(repo_id, (created_at IS NULL, created_at, repo_id)) AS parent_id
  FROM forks WHERE forkee_id IS NOT NULL AND repo_id IS NOT NULL
  GROUP BY forkee_id
), walk AS (
  SELECT e.repo_id AS start_id, e.parent_id AS node, 1 AS depth FROM edges e
  UNION ALL
  SELECT w.start_id, e.parent_id, w.depth + 1
  FROM walk w JOIN edges e ON e.repo_id = w.node
  WHERE w.depth <= (SELECT count(*) FROM edges)
), ends AS (
  SELECT w.start_id, w.node, w.depth FROM walk w
  WHERE w.node NOT IN (SELECT repo_id FROM edges)
)
SELECT e.repo_id, en.node AS root_repo_id, CAST(en.depth AS BIGINT) AS depth
FROM edges e LEFT JOIN ends en ON en.start_id = e.repo_id
"""

FORK_NETWORK_SIZES_SQL = FORK_NETWORK_ROOTS_SQL.replace(
    "SELECT e.repo_id, en.node AS root_repo_id, CAST(en.depth AS BIGINT) AS depth\nFROM edges e LEFT JOIN ends en ON en.start_id = e.repo_id\n",
    "SELECT en.node AS root_repo_id, CAST(count(*) AS BIGINT) AS forks, CAST(count(*) FILTER (WHERE en.depth = 1) AS BIGINT) AS direct_forks, "
    "CAST(max(en.depth) AS BIGINT) AS max_depth\nFROM ends en GROUP BY en.node\n",
)

_TEAMS = """
, names AS (
  SELECT DISTINCT repo_id, repo_name, repo_owner FROM pushes
  WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND repo_owner IS NOT NULL
), team_dim AS (
  SELECT DISTINCT lower(trim(team_name)) AS team_key, team_name FROM (
    SELECT repo_owner AS team_name FROM names
    UNION SELECT split_part(original_repo, '/', 1) FROM forks WHERE original_repo IS NOT NULL
  )
), daily AS (
  SELECT CAST(event_created_at AS DATE) AS activity_date, repo_name,
         count(DISTINCT event_id) AS total_events,
         count(DISTINCT CASE WHEN activity_type = 'Push' THEN event_id END) AS push_events,
         count(DISTINCT user_login) AS active_users
  FROM merged WHERE event_created_at IS NOT NULL AND repo_name IS NOT NULL GROUP BY 1, 2
), weekly AS (
  SELECT lower(trim(n.repo_owner)) AS team_key, CAST(date_trunc('week', d.activity_date) AS DATE) AS activity_week,
         CAST(count(DISTINCT d.total_events) AS BIGINT) AS total_events,
         CAST(count(DISTINCT d.repo_name) AS BIGINT) AS active_repos,
         CAST(count(DISTINCT d.active_users) AS BIGINT) AS active_members,
         CAST(sum(d.push_events) AS BIGINT) AS total_commits
  FROM daily d JOIN names n ON d.repo_name = n.repo_name
  GROUP BY 1, 2
), team_forks AS (
  SELECT lower(trim(split_part(original_repo, '/', 1))) AS team_key, count(*) AS forks_received
  FROM forks WHERE original_repo IS NOT NULL GROUP BY 1
), gaps AS (
  SELECT lower(trim(repo_owner)) AS team_key,
         date_diff('hour', date_trunc('hour', created_at),
                   date_trunc('hour', lead(created_at) OVER (PARTITION BY repo_owner ORDER BY created_at))) AS gap
  FROM pushes WHERE repo_owner IS NOT NULL AND created_at IS NOT NULL
), cadence AS (
  SELECT team_key, avg(gap) AS avg_hours FROM gaps GROUP BY team_key
)
"""

TEAM_DIMENSION_SQL = _SILVER + _TEAMS + "SELECT team_key, team_name FROM team_dim"

TEAM_WEEKLY_ACTIVITY_SQL = _SILVER + _TEAMS + "SELECT * FROM weekly"

TEAM_FORK_COUNTS_SQL = _SILVER + _TEAMS + "SELECT team_key, CAST(forks_received AS BIGINT) AS forks_received FROM team_forks"

TEAM_PERFORMANCE_SQL = _SILVER + _TEAMS + """
SELECT t.team_name, w.activity_week, w.total_events, w.active_repos, w.active_members, w.total_commits,
       CAST(coalesce(f.forks_received, 0) AS BIGINT) AS forks_received,
       CAST(coalesce(c.avg_hours, 0) AS DOUBLE) AS avg_hours_between_commits,
       CASE WHEN w.active_members = 0 THEN NULL
            ELSE ((200 * w.total_commits + w.active_members) // (2 * w.active_members)) / 100.0 END AS commits_per_member
FROM team_dim t
JOIN weekly w ON w.team_key = t.team_key
LEFT JOIN team_forks f ON f.team_key = t.team_key
LEFT JOIN cadence c ON c.team_key = t.team_key
"""

CHECK_PUSH_RULES_SQL = _SILVER + f"""
SELECT 'missing_required' AS rule, event_id, event_type, created_at AS push_event_created_at, user_id AS push_user_id, repo_id AS push_repo_id
FROM pushes WHERE event_id IS NULL OR event_type IS NULL OR created_at IS NULL OR user_id IS NULL OR repo_id IS NULL
UNION ALL
SELECT 'time_out_of_range', event_id, event_type, created_at, user_id, repo_id
FROM pushes WHERE created_at < TIMESTAMP '2010-01-01 00:00:00' OR created_at > {AS_OF}
UNION ALL
SELECT 'missing_repo_name', event_id, event_type, created_at, user_id, repo_id
FROM pushes WHERE repo_owner IS NULL OR repo_owner = '' OR repo_name IS NULL OR repo_name = ''
UNION ALL
SELECT 'commit_count_mismatch', event_id, event_type, created_at, user_id, repo_id
FROM pushes WHERE TRY_CAST(size_text AS BIGINT) < 0
"""

REPO_ACTIVITY_SUMMARY_SQL = _SILVER + """
, push_side AS (
  SELECT repo_id, count(DISTINCT event_id) AS pushes, count(DISTINCT commit_sha) AS distinct_commits,
         count(DISTINCT author_email) AS distinct_authors, min(created_at) AS first_push_at, max(created_at) AS last_push_at
  FROM push_commit_rows WHERE repo_id IS NOT NULL GROUP BY repo_id
), fork_side AS (
  SELECT repo_id, count(DISTINCT event_id) AS forks_received FROM forks WHERE repo_id IS NOT NULL GROUP BY repo_id
)
SELECT coalesce(p.repo_id, f.repo_id) AS repo_id,
       CAST(coalesce(p.pushes, 0) AS BIGINT) AS pushes,
       CAST(coalesce(p.distinct_commits, 0) AS BIGINT) AS distinct_commits,
       CAST(coalesce(p.distinct_authors, 0) AS BIGINT) AS distinct_authors,
       CAST(coalesce(f.forks_received, 0) AS BIGINT) AS forks_received,
       p.first_push_at, p.last_push_at
FROM push_side p FULL OUTER JOIN fork_side f ON p.repo_id = f.repo_id
"""

BRANCH_ACTIVITY_SQL = _SILVER + """
SELECT repo_owner, repo_name, branch_name,
       CAST(count(DISTINCT event_id) AS BIGINT) AS pushes,
       CAST(count(DISTINCT commit_sha) AS BIGINT) AS distinct_commits,
       max(created_at) AS last_push_at
FROM push_commit_rows
WHERE repo_owner IS NOT NULL AND repo_name IS NOT NULL AND branch_name IS NOT NULL
GROUP BY 1, 2, 3
"""

AUTHOR_DAILY_COMMITS_SQL = _SILVER + r"""
, authored AS (
  SELECT lower(regexp_replace(author_email, '^\s+|\s+$', '', 'g')) AS author, CAST(created_at AS DATE) AS activity_date,
         commit_sha, event_id, repo_owner, repo_name
  FROM push_commit_rows WHERE author_email IS NOT NULL AND created_at IS NOT NULL
)
SELECT author, activity_date,
       CAST(count(DISTINCT commit_sha) AS BIGINT) AS commits,
       CAST(count(DISTINCT event_id) AS BIGINT) AS pushes,
       CAST(count(DISTINCT CASE WHEN repo_owner IS NOT NULL AND repo_name IS NOT NULL THEN (repo_owner, repo_name) END) AS BIGINT) AS repositories
FROM authored WHERE author <> ''
GROUP BY 1, 2
"""

REPEATED_COMMITS_SQL = _SILVER + """
SELECT commit_sha, CAST(count(DISTINCT event_id) AS BIGINT) AS pushes,
       CAST(count(DISTINCT branch_name) AS BIGINT) AS branches,
       CAST(count(DISTINCT CASE WHEN repo_owner IS NOT NULL AND repo_name IS NOT NULL THEN (repo_owner, repo_name) END) AS BIGINT) AS repositories,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM push_commit_rows WHERE commit_sha IS NOT NULL AND event_id IS NOT NULL
GROUP BY commit_sha HAVING count(DISTINCT event_id) >= 2
"""

EVENT_TYPE_DAILY_SQL = _SILVER + """
SELECT CAST(created_at AS DATE) AS event_date, event_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT event_id) AS BIGINT) AS events, CAST(count(DISTINCT actor_id_text) AS BIGINT) AS actors
FROM typed WHERE event_type IS NOT NULL GROUP BY 1, 2
"""

PULL_REQUEST_DAILY_SQL = _SILVER + """
SELECT CAST(created_at AS DATE) AS event_date, full_name AS repo_name,
       CAST(count(DISTINCT CASE WHEN action = 'opened' THEN event_id END) AS BIGINT) AS opened,
       CAST(count(DISTINCT CASE WHEN action = 'closed' THEN event_id END) AS BIGINT) AS closed,
       CAST(count(DISTINCT CASE WHEN action = 'closed' AND pr_merged_nested = 'true' THEN event_id END) AS BIGINT) AS merged
FROM typed
WHERE event_type = 'PullRequestEvent' AND event_id IS NOT NULL AND full_name IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2
"""

ISSUE_LABEL_DAILY_SQL = _SILVER + """
, opened AS (
  SELECT CAST(created_at AS DATE) AS event_date, event_id,
         CASE WHEN labels_type = 'ARRAY' AND len(label_names) > 0 THEN label_names ELSE [NULL::VARCHAR] END AS labels
  FROM typed
  WHERE event_type = 'IssuesEvent' AND action = 'opened' AND event_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT event_date, label, CAST(count(DISTINCT event_id) AS BIGINT) AS issues
FROM (SELECT event_date, event_id, unnest(labels) AS label FROM opened)
GROUP BY 1, 2
"""

RECORDING_LAG_DAILY_SQL = _SILVER + """
, lags AS (
  SELECT CAST(created_at AS DATE) AS event_date, (epoch_us(event_time) - epoch_us(created_at)) / 1000000.0 AS lag
  FROM typed WHERE created_at IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_date, CAST(count(*) AS BIGINT) AS rows, CAST(avg(lag) AS DOUBLE) AS avg_lag_seconds,
       CAST(max(lag) AS DOUBLE) AS max_lag_seconds, CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS late_rows
FROM lags GROUP BY 1
"""

WEEKLY_TOP_REPOSITORIES_SQL = _SILVER + """
, per_repo AS (
  SELECT CAST(date_trunc('week', created_at) AS DATE) AS week, repo_owner || '/' || repo_name AS repository,
         CAST(count(DISTINCT user_id) AS BIGINT) AS pushers, CAST(count(DISTINCT event_id) AS BIGINT) AS pushes
  FROM pushes
  WHERE created_at IS NOT NULL AND repo_owner IS NOT NULL AND repo_name IS NOT NULL AND user_id IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY pushers DESC, repository ASC) AS BIGINT) AS rank FROM per_repo
)
SELECT week, rank, repository, pushers, pushes FROM ranked WHERE rank <= 10
"""

DUPLICATE_DELIVERIES_SQL = _SILVER + """
SELECT event_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT event_data) AS BIGINT) AS distinct_documents,
       min(event_time) AS first_recorded, max(event_time) AS last_recorded
FROM typed WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) >= 2
"""

IDENTITY_CHANGES_SQL = _SILVER + """
, pairs AS (
  SELECT DISTINCT 'actor' AS entity, user_id AS entity_id, user_login AS name FROM typed WHERE user_id IS NOT NULL AND user_login IS NOT NULL
  UNION
  SELECT DISTINCT 'repo', repo_id, full_name FROM typed WHERE repo_id IS NOT NULL AND full_name IS NOT NULL
)
SELECT entity, entity_id, CAST(count(*) AS BIGINT) AS name_count, list_sort(list(name)) AS names
FROM pairs GROUP BY 1, 2 HAVING count(*) >= 2
"""

INCREMENTAL_WINDOW_SQL = _SILVER + """
SELECT user_id, user_login, event_id, repo_id, created_at AS event_created_at
FROM pushes
WHERE user_id IS NOT NULL AND user_login IS NOT NULL AND event_id IS NOT NULL AND repo_id IS NOT NULL
  AND created_at >= (SELECT max(last_contribution_date) FROM prior_contributions) - INTERVAL 24 HOURS
"""

TYPED_EVENTS_SQL = """
WITH docs AS (
  SELECT CASE WHEN json_valid(event_data) THEN CASE WHEN json_type(event_data) = 'OBJECT' THEN event_data END END AS d
  FROM raw_events
), base AS (
  SELECT d, json_extract_string(d, '$.type') AS t FROM docs
)
SELECT
  json_extract_string(d, '$.id') AS event_id,
  t AS event_type,
  json_extract_string(d, '$.repo.id') AS repo_id,
  json_extract_string(d, '$.repo.name') AS repo_name,
  json_extract_string(d, '$.actor.id') AS actor_id,
  json_extract_string(d, '$.actor.login') AS actor_login,
  json_extract_string(d, '$.created_at') AS event_created_at,
  CASE WHEN t = 'PushEvent' THEN json_extract_string(d, '$.payload.ref') END AS push_ref,
  CASE WHEN t = 'PushEvent' THEN TRY_CAST(json_extract_string(d, '$.payload.size') AS BIGINT) END AS push_size,
  CASE WHEN t = 'PushEvent' THEN TRY_CAST(json_extract_string(d, '$.payload.distinct_size') AS BIGINT) END AS push_distinct_size,
  CASE WHEN t = 'PushEvent' THEN json_extract_string(d, '$.payload.head') END AS push_head,
  CASE WHEN t = 'PushEvent' THEN json_extract_string(d, '$.payload.before') END AS push_before,
  CASE WHEN t = 'PushEvent' THEN json_extract_string(d, '$.payload.commits') END AS push_commits_array,
  CASE WHEN t = 'PushEvent' AND json_type(d, '$.payload.commits') = 'ARRAY'
       THEN CAST(json_array_length(d, '$.payload.commits') AS BIGINT) END AS push_commits_count,
  CASE WHEN t = 'PushEvent' THEN json_extract_string(d, '$.payload.commits_sha') END AS push_commits_sha,
  CASE WHEN t = 'PushEvent' THEN json_extract_string(d, '$.payload.commits_author_email') END AS push_commits_author_email,
  CASE WHEN t = 'PushEvent' THEN json_extract_string(d, '$.payload.commits_author_name') END AS push_commits_author_name,
  CASE WHEN t = 'PushEvent' THEN json_extract_string(d, '$.payload.commits_message') END AS push_commits_message,
  CASE WHEN t = 'PushEvent' THEN json_extract_string(d, '$.payload.commits_distinct') END AS push_commits_distinct,
  CASE WHEN t = 'PullRequestEvent' THEN TRY_CAST(json_extract_string(d, '$.payload.number') AS BIGINT) END AS pr_number,
  CASE WHEN t = 'PullRequestEvent' THEN json_extract_string(d, '$.payload.action') END AS pr_action,
  CASE WHEN t = 'PullRequestEvent' THEN json_extract_string(d, '$.payload.pull_request_title') END AS pr_title,
  CASE WHEN t = 'PullRequestEvent' THEN json_extract_string(d, '$.payload.pull_request_user_login') END AS pr_user_login,
  CASE WHEN t = 'PullRequestEvent' THEN json_extract_string(d, '$.payload.pull_request_merged') END AS pr_merged,
  CASE WHEN t = 'IssuesEvent' THEN TRY_CAST(json_extract_string(d, '$.payload.number') AS BIGINT) END AS issue_number,
  CASE WHEN t = 'IssuesEvent' THEN json_extract_string(d, '$.payload.action') END AS issue_action,
  CASE WHEN t = 'IssuesEvent' THEN json_extract_string(d, '$.payload.issue_title') END AS issue_title,
  CASE WHEN t = 'IssuesEvent' THEN json_extract_string(d, '$.payload.issue_user_login') END AS issue_user_login,
  CASE WHEN t = 'IssuesEvent' THEN json_extract_string(d, '$.payload.issue_labels') END AS issue_labels
FROM base
"""

REPO_DIMENSION_FORK_BY_ID_SQL = _SILVER + f"""
, names AS (
  SELECT DISTINCT repo_id, repo_name, repo_owner FROM pushes
  WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND repo_owner IS NOT NULL
), activity AS (
  SELECT repo_id, min(created_at) AS first_activity_date, max(created_at) AS last_activity_date,
         CAST(count(DISTINCT event_id) AS BIGINT) AS total_events
  FROM pushes WHERE repo_id IS NOT NULL GROUP BY repo_id
), fork_counts AS (
  SELECT repo_id, count(*) AS fork_count FROM forks WHERE repo_id IS NOT NULL GROUP BY repo_id
)
SELECT n.repo_id, n.repo_name, n.repo_owner, a.first_activity_date, a.last_activity_date, a.total_events,
       CAST(coalesce(f.fork_count, 0) AS BIGINT) AS fork_count, {AS_OF} AS updated_at
FROM names n
LEFT JOIN activity a USING (repo_id)
LEFT JOIN fork_counts f USING (repo_id)
"""

TEAM_SPELLING_CONFLICTS_SQL = _SILVER + _TEAMS + """
SELECT team_key, CAST(count(*) AS BIGINT) AS spellings, list_sort(list(team_name)) AS names
FROM team_dim GROUP BY team_key HAVING count(*) >= 2
"""

SHORT_NAME_COLLISIONS_SQL = _SILVER + _TEAMS + """
SELECT repo_name, CAST(count(DISTINCT lower(trim(repo_owner))) AS BIGINT) AS owners,
       CAST(count(DISTINCT repo_id) AS BIGINT) AS repositories,
       list_sort(list(DISTINCT lower(trim(repo_owner)))) AS owner_keys
FROM names GROUP BY repo_name HAVING count(DISTINCT lower(trim(repo_owner))) >= 2
"""

PUSH_EVENTS_SQL = _SILVER + """
SELECT event_id, event_type, CASE public_text WHEN 'true' THEN true WHEN 'false' THEN false END AS push_is_public_event,
       created_at AS push_event_created_at, user_id AS push_user_id, user_login AS push_user_login,
       display_login AS push_user_display_login, avatar_url AS push_user_avatar_url, repo_id AS push_repo_id,
       repo_owner AS push_repo_owner, repo_name AS push_repo_name,
       TRY_CAST(push_id_text AS BIGINT) AS push_id, TRY_CAST(repository_id_text AS BIGINT) AS push_repository_id,
       ref AS push_git_reference, branch_name AS push_branch_name, head AS push_head_commit_sha,
       before_sha AS push_before_commit_sha, TRY_CAST(size_text AS BIGINT) AS push_total_commits,
       TRY_CAST(distinct_size_text AS BIGINT) AS push_distinct_commits, commits_text AS push_commits_array,
       CAST(number_of_commits AS BIGINT) AS number_of_commits,
       flatten(list_transform(CAST(json_extract(commits_text, '$[*]') AS VARCHAR[]), lambda c:
         list_transform(range(copies), lambda i: struct_pack(
           sha := json_extract_string(c, '$.sha'),
           message := json_extract_string(c, '$.message'),
           author_name := json_extract_string(c, '$.author.name'),
           author_email := json_extract_string(c, '$.author.email'),
           "distinct" := CASE json_extract_string(c, '$.distinct') WHEN 'true' THEN true WHEN 'false' THEN false END,
           url := json_extract_string(c, '$.url'))))) AS parsed_commits
FROM pushes
"""

DAILY_ACTIVITY_PARTITION_REFRESH_SQL = _SILVER_TEMPLATE.replace(
    "{source}",
    "(SELECT event_data, event_time FROM raw_events UNION ALL SELECT event_data, event_time FROM " + LANDED_LINES + " l)",
) + DAILY_ACTIVITY_SQL[len(_SILVER):]

_GOLD_FOR_CHECKS = _TEAMS + f"""
, daily_full AS (
  SELECT CAST(event_created_at AS DATE) AS activity_date, repo_name,
         count(DISTINCT event_id) AS total_events, count(DISTINCT user_login) AS active_users
  FROM merged WHERE event_created_at IS NOT NULL AND repo_name IS NOT NULL GROUP BY 1, 2
), performance AS (
  SELECT t.team_name, w.total_commits, w.active_repos
  FROM team_dim t JOIN weekly w ON w.team_key = t.team_key
), quality AS (
  SELECT date_trunc('day', created_at) AS metric_date, count(*) AS total_events,
         count(*) FILTER (WHERE repo_owner IS NULL OR repo_name IS NULL) AS errors
  FROM pushes GROUP BY 1
), quality_rated AS (
  SELECT metric_date, total_events,
         CASE WHEN 100 * errors < total_events THEN 'Excellent' WHEN 100 * errors < 5 * total_events THEN 'Good'
              WHEN 100 * errors < 10 * total_events THEN 'Fair' ELSE 'Poor' END AS quality_rating
  FROM quality
), contributions AS (
  SELECT user_id FROM pushes
  WHERE user_id IS NOT NULL AND user_login IS NOT NULL AND event_id IS NOT NULL AND repo_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY user_id, user_login
)
"""

def _status_rows(relation: str, source: str, predicates: dict[str, str]) -> str:
    parts = [
        f"SELECT '{relation}' AS relation, '{column}' AS column_name, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS failures FROM {source}"
        for column, cond in predicates.items()
    ]
    return "\nUNION ALL\n".join(parts)


CHECK_POSITIVE_VALUE_SQL = _SILVER + _GOLD_FOR_CHECKS + """
, counts AS (
""" + "\nUNION ALL\n".join([
    _status_rows("daily_activity", "daily_full", {"total_events": "total_events <= 0", "active_users": "active_users <= 0"}),
    _status_rows("team_performance", "performance", {"total_commits": "total_commits <= 0", "active_repos": "active_repos <= 0"}),
    _status_rows("quality_metrics", "quality", {"total_events": "total_events <= 0"}),
]) + """
)
SELECT relation, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts
"""

CHECK_ACCEPTED_VALUES_SQL = _SILVER + _GOLD_FOR_CHECKS + """
SELECT 'typed_events' AS relation, 'event_type' AS column_name, event_type AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT event_type FROM typed UNION ALL SELECT NULL FROM raw_events WHERE NOT (CASE WHEN json_valid(event_data) THEN json_type(event_data) = 'OBJECT' ELSE false END))
WHERE event_type IS NOT NULL AND event_type NOT IN ('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'WatchEvent') GROUP BY 3
UNION ALL
SELECT 'push_events', 'event_type', event_type, count(*) FROM pushes WHERE event_type IS NOT NULL AND event_type <> 'PushEvent' GROUP BY 3
UNION ALL
SELECT 'push_events', 'push_branch_name', branch_name, count(*) FROM pushes
WHERE branch_name IS NOT NULL AND branch_name NOT IN ('main', 'master', 'dev') GROUP BY 3
UNION ALL
SELECT 'quality_metrics', 'quality_rating', quality_rating, count(*) FROM quality_rated
WHERE quality_rating NOT IN ('Excellent', 'Good', 'Fair', 'Poor') GROUP BY 3
"""

CHECK_UNIQUE_SQL = _SILVER + _GOLD_FOR_CHECKS + """
, repo_rows AS (SELECT DISTINCT repo_id, repo_name, repo_owner FROM names)
SELECT 'typed_events' AS relation, 'event_id' AS column_name, event_id AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM typed WHERE event_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'push_events', 'event_id', event_id, count(*) FROM pushes WHERE event_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'repo_dimension', 'repo_id', CAST(repo_id AS VARCHAR), count(*) FROM repo_rows GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'user_contributions', 'user_id', CAST(user_id AS VARCHAR), count(*) FROM contributions GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'quality_metrics', 'metric_date', strftime(metric_date, '%Y-%m-%d %H:%M:%S'), count(*) FROM quality
WHERE metric_date IS NOT NULL GROUP BY 3 HAVING count(*) > 1
"""

CHECK_UNIQUE_COMPOSITE_SQL = _SILVER + _GOLD_FOR_CHECKS + """
SELECT strftime(activity_date, '%Y-%m-%d') || repo_name AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM daily_full GROUP BY 1 HAVING count(*) > 1
"""

def _not_null(relation: str, source: str, columns: list[str]) -> str:
    return _status_rows(relation, source, {c: f"{c} IS NULL" for c in columns})


CHECK_NOT_NULL_SQL = _SILVER + _GOLD_FOR_CHECKS + f"""
, typed_all AS (
  SELECT json_extract_string(d, '$.id') AS event_id, json_extract_string(d, '$.type') AS event_type,
         json_extract_string(d, '$.repo.id') AS repo_id, json_extract_string(d, '$.repo.name') AS repo_name,
         json_extract_string(d, '$.actor.id') AS actor_id, json_extract_string(d, '$.actor.login') AS actor_login,
         json_extract_string(d, '$.created_at') AS event_created_at
  FROM (SELECT CASE WHEN json_valid(event_data) THEN CASE WHEN json_type(event_data) = 'OBJECT' THEN event_data END END AS d
        FROM raw_events)
), push_rows AS (
  SELECT event_id, push_id_text AS push_id, number_of_commits, public_text AS push_is_public_event,
         created_at AS push_event_created_at, user_id AS push_user_id, user_login AS push_user_login,
         repo_id AS push_repo_id, repo_owner AS push_repo_owner, repo_name AS push_repo_name,
         TRY_CAST(repository_id_text AS BIGINT) AS push_repository_id, ref AS push_git_reference,
         head AS push_head_commit_sha, TRY_CAST(size_text AS BIGINT) AS push_total_commits,
         TRY_CAST(distinct_size_text AS BIGINT) AS push_distinct_commits
  FROM pushes
), repo_rows AS (
  SELECT DISTINCT repo_id, repo_name, repo_owner, 0 AS total_events FROM names
), contribution_rows AS (
  SELECT user_id, user_login, 1 AS total_contributions, 1 AS repos_contributed_to,
         min(created_at) AS first_contribution_date, max(created_at) AS last_contribution_date, 1 AS updated_at
  FROM pushes
  WHERE user_id IS NOT NULL AND user_login IS NOT NULL AND event_id IS NOT NULL AND repo_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY user_id, user_login
), daily_rows AS (
  SELECT activity_date, repo_name, total_events, 0 AS push_events, 0 AS fork_events, active_users FROM daily_full
), quality_rows AS (
  SELECT metric_date, total_events, 0 AS error_rate, 0 AS unique_users, 0 AS unique_repositories,
         0 AS avg_commits_per_push, quality_rating FROM quality_rated
), counts AS (
""" + "\nUNION ALL\n".join([
    _not_null("raw_events", "raw_events", ["event_data", "event_time"]),
    _not_null("typed_events", "typed_all", ["event_id", "event_type", "repo_id", "repo_name", "actor_id", "actor_login", "event_created_at"]),
    _not_null("push_events", "push_rows", [
        "event_id", "push_id", "number_of_commits", "push_is_public_event", "push_event_created_at",
        "push_user_id", "push_user_login", "push_repo_id", "push_repo_owner", "push_repo_name",
        "push_repository_id", "push_git_reference", "push_head_commit_sha", "push_total_commits",
        "push_distinct_commits"]),
    _not_null("push_commits", "push_commit_rows", ["commit_sha"]),
    _not_null("repo_dimension", "repo_rows", ["repo_id", "repo_name", "repo_owner", "total_events"]),
    _not_null("daily_activity", "daily_rows", ["activity_date", "repo_name", "total_events", "push_events", "fork_events", "active_users"]),
    _not_null("user_contributions", "contribution_rows", [
        "user_id", "user_login", "total_contributions", "repos_contributed_to",
        "first_contribution_date", "last_contribution_date", "updated_at"]),
    _not_null("team_performance", "performance", ["team_name", "total_commits", "active_repos"]),
    _not_null("quality_metrics", "quality_rows", [
        "metric_date", "total_events", "error_rate", "unique_users", "unique_repositories",
        "avg_commits_per_push", "quality_rating"]),
]) + """
)
SELECT relation, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts
"""

def _values(rows: list[tuple[str, str]]) -> str:
    return "VALUES " + ", ".join(f"('{a}', '{b}')" for a, b in rows)


_UNIQUE_DECLARED = [("typed_events", "event_id"), ("push_events", "event_id"), ("repo_dimension", "repo_id"),
                    ("user_contributions", "user_id"), ("quality_metrics", "metric_date")]
_ACCEPTED_DECLARED = [("typed_events", "event_type"), ("push_events", "event_type"),
                      ("push_events", "push_branch_name"), ("quality_metrics", "quality_rating")]
_RULES = ["missing_required", "time_out_of_range", "missing_repo_name", "commit_count_mismatch"]

TEST_SUITE_SQL = f"""
WITH checks AS (
  SELECT relation, 'not_null' AS check_name, column_name, failures FROM ({CHECK_NOT_NULL_SQL}) nn
  UNION ALL
  SELECT d.relation, 'unique', d.column_name, CAST(count(u.value) AS BIGINT)
  FROM ({_values(_UNIQUE_DECLARED)}) d(relation, column_name)
  LEFT JOIN ({CHECK_UNIQUE_SQL}) u ON u.relation = d.relation AND u.column_name = d.column_name
  GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'daily_activity', 'unique_combination', 'activity_date||repo_name', CAST(count(*) AS BIGINT)
  FROM ({CHECK_UNIQUE_COMPOSITE_SQL}) c
  UNION ALL
  SELECT d.relation, 'accepted_values', d.column_name, CAST(count(a.value) AS BIGINT)
  FROM ({_values(_ACCEPTED_DECLARED)}) d(relation, column_name)
  LEFT JOIN ({CHECK_ACCEPTED_VALUES_SQL}) a ON a.relation = d.relation AND a.column_name = d.column_name
  GROUP BY 1, 2, 3
  UNION ALL
  SELECT relation, 'positive_value', column_name, failures FROM ({CHECK_POSITIVE_VALUE_SQL}) pv
  UNION ALL
  SELECT 'raw_events', 'is_timestamp', 'event_time', CAST(0 AS BIGINT)
  UNION ALL
  SELECT 'push_events', 'push_rule:' || r.rule, '*', CAST(count(v.rule) AS BIGINT)
  FROM (VALUES {", ".join(f"('{r}')" for r in _RULES)}) r(rule)
  LEFT JOIN ({CHECK_PUSH_RULES_SQL}) v ON v.rule = r.rule
  GROUP BY r.rule
)
SELECT relation, check_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
"""

FULL_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS relation, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) t"
    for name, sql in [
        ("typed_events", TYPED_EVENTS_SQL), ("push_events", PUSH_EVENTS_SQL), ("fork_events", FORK_EVENTS_SQL),
        ("push_commits", PUSH_COMMITS_SQL), ("merged_events", MERGED_EVENTS_SQL),
        ("repo_dimension", REPO_DIMENSION_SQL), ("daily_activity", DAILY_ACTIVITY_SQL),
        ("user_contributions", USER_CONTRIBUTIONS_SQL), ("repo_health", REPO_HEALTH_SQL),
        ("team_performance", TEAM_PERFORMANCE_SQL), ("quality_metrics", QUALITY_METRICS_SQL),
    ]
)

ORACLE_SQL = {
    "test_suite": TEST_SUITE_SQL,
    "full_build": FULL_BUILD_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "push_events": PUSH_EVENTS_SQL,
    "daily_activity_partition_refresh": DAILY_ACTIVITY_PARTITION_REFRESH_SQL,
    "check_positive_value": CHECK_POSITIVE_VALUE_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_unique_composite": CHECK_UNIQUE_COMPOSITE_SQL,
    "repo_dimension_fork_by_id": REPO_DIMENSION_FORK_BY_ID_SQL,
    "team_spelling_conflicts": TEAM_SPELLING_CONFLICTS_SQL,
    "short_name_collisions": SHORT_NAME_COLLISIONS_SQL,
    "typed_events": TYPED_EVENTS_SQL,
    "fork_events": FORK_EVENTS_SQL,
    "push_commits": PUSH_COMMITS_SQL,
    "merged_events": MERGED_EVENTS_SQL,
    "team_dimension": TEAM_DIMENSION_SQL,
    "team_weekly_activity": TEAM_WEEKLY_ACTIVITY_SQL,
    "team_fork_counts": TEAM_FORK_COUNTS_SQL,
    "team_performance": TEAM_PERFORMANCE_SQL,
    "check_push_rules": CHECK_PUSH_RULES_SQL,
    "repo_activity_summary": REPO_ACTIVITY_SUMMARY_SQL,
    "branch_activity": BRANCH_ACTIVITY_SQL,
    "author_daily_commits": AUTHOR_DAILY_COMMITS_SQL,
    "repeated_commits": REPEATED_COMMITS_SQL,
    "event_type_daily": EVENT_TYPE_DAILY_SQL,
    "pull_request_daily": PULL_REQUEST_DAILY_SQL,
    "issue_label_daily": ISSUE_LABEL_DAILY_SQL,
    "recording_lag_daily": RECORDING_LAG_DAILY_SQL,
    "weekly_top_repositories": WEEKLY_TOP_REPOSITORIES_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "identity_changes": IDENTITY_CHANGES_SQL,
    "incremental_window": INCREMENTAL_WINDOW_SQL,
    "partition_layout": PARTITION_LAYOUT_SQL,
    "push_commit_positions": PUSH_COMMIT_POSITIONS_SQL,
    "daily_activity_by_full_name": DAILY_ACTIVITY_BY_FULL_NAME_SQL,
    "repo_health_by_full_name": REPO_HEALTH_BY_FULL_NAME_SQL,
    "team_activity_event_level": TEAM_ACTIVITY_EVENT_LEVEL_SQL,
    "check_is_timestamp": CHECK_IS_TIMESTAMP_SQL,
    "check_bronze_rows": CHECK_BRONZE_ROWS_SQL,
    "land_archive_files": LAND_ARCHIVE_FILES_SQL,
    "restart_landing_after_stop": LAND_ARCHIVE_FILES_SQL,
    "stream_land_archive": LAND_ARCHIVE_FILES_SQL,
    "incremental_delete_insert": INCREMENTAL_DELETE_INSERT_SQL,
    "late_pushes_missed_by_refresh": LATE_PUSHES_MISSED_BY_REFRESH_SQL,
    "incremental_build": INCREMENTAL_BUILD_SQL,
    "contributions_refresh_corrected": CONTRIBUTIONS_REFRESH_CORRECTED_SQL,
    "fork_network_roots": FORK_NETWORK_ROOTS_SQL,
    "fork_network_sizes": FORK_NETWORK_SIZES_SQL,
    "materialize_view": FORK_EVENTS_SQL,
    "stream_fork_events": FORK_EVENTS_SQL,
    "materialize_table": PUSH_COMMITS_SQL,
    "stream_typed_events": TYPED_EVENTS_SQL,
    "daily_activity": DAILY_ACTIVITY_SQL,
    "user_contributions": USER_CONTRIBUTIONS_SQL,
    "repo_health": REPO_HEALTH_SQL,
    "quality_metrics": QUALITY_METRICS_SQL,
    "team_push_cadence": TEAM_PUSH_CADENCE_SQL,
    "hourly_activity_profile": HOURLY_ACTIVITY_PROFILE_SQL,
    "freshness_report": FRESHNESS_REPORT_SQL,
    "repo_dimension": REPO_DIMENSION_SQL,
    "cluster_layout": DAILY_ACTIVITY_SQL,
    "stream_daily_activity": DAILY_ACTIVITY_SQL,
    "stream_quality_metrics": QUALITY_METRICS_SQL,
}
