SELECT * EXCLUDE (scope) FROM user_summaries WHERE scope = 'history'
