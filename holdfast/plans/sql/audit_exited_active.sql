SELECT * FROM churn WHERE [exited, is_active_member] = [1, 1]
