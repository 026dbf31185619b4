SELECT *, ((proba_up > 0.5)::INT = y_true)::INT AS hit
FROM decision_logs
WHERE bar_time IS NOT NULL AND symbol IS NOT NULL
    AND isfinite(proba_up) AND proba_up BETWEEN 0 AND 1 AND y_true IN (0, 1) AND isfinite(ret_fwd)
