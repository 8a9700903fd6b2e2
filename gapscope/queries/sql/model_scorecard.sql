SELECT model_used,
       count(*) AS calls,
       count(*) FILTER (status = 'api_error') AS api_errors,
       count(*) FILTER (status = 'parse_error') AS parse_errors,
       count(*) FILTER (status = 'ok') AS answers,
       percent(count(*) FILTER (status = 'ok' AND confidence_score < 0.6), answers)
           AS low_confidence_pct,
       percent(count(*) FILTER (verdict = 'verbatim'), answers) AS verbatim_quote_pct,
       percent(count(*) FILTER (verdict = 'not_found'), answers) AS invented_quote_pct
FROM model_replies
JOIN parse_abstractions USING (reply_id)
LEFT JOIN verify_evidence_quotes USING (reply_id)
GROUP BY model_used
