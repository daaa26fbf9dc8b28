-- uses: status_units, latest_results
SELECT units.model, app, units.unit AS first_unit, public_address,
       coalesce(ingress.reply, private.reply) AS inner_address,
       CASE WHEN ingress.reply IS NOT NULL THEN 'ingress'
           WHEN private.reply IS NOT NULL THEN 'private' END AS inner_source
FROM status_units AS units
LEFT JOIN latest_results AS ingress
       ON ingress.model = units.model AND ingress.unit = app || '/0' AND ingress.command = 'ingress-address'
LEFT JOIN latest_results AS private
       ON private.model = units.model AND private.unit = app || '/0' AND private.command = 'private-address'
WHERE pos = 0
