SELECT request_id, host, count(entry) > 0 AS onsite, arg_max(entry, length(entry)) AS matched_domain
FROM (SELECT request_id, ${host} AS host FROM queued_requests)
LEFT JOIN (SELECT lower(domain_name) AS entry FROM allowed_domains WHERE domain_name <> '')
    ON host = entry OR ends_with(host, '.' || entry)
GROUP BY request_id, host
