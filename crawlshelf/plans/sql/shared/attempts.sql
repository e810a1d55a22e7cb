-- Each fetch attempt once, with its host.
SELECT DISTINCT *, ${host} AS host FROM fetch_log
