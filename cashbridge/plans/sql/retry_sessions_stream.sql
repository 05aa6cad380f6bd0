-- uses: retry_sessions
SELECT * FROM rpt_retry_sessions
