-- uses: readable_polls, model_readiness
SELECT model, verdict, blocking_app, ts AS as_of,
       verdict <> 'ready' AND (SELECT epoch_us(max(ts)) FROM status_docs) - epoch_us(ts) > 86400e6 AS timed_out
FROM model_readiness JOIN readable_polls USING (model)
WHERE is_current
