SELECT * RENAME (timestamp AS session_timestamp) FROM silver_sessions
