WITH r AS (SELECT
  max(value) FILTER (WHERE kind = 'notary_rate') AS notary, max(value) FILTER (WHERE kind = 'exit_fee_rate') AS exit_fee,
  max(value) FILTER (WHERE kind = 'maintenance_rate') AS maint, max(value) FILTER (WHERE kind = 'wealth_tax_rate') AS wealth,
  max(value) FILTER (WHERE kind = 'vacancy_rate') AS vacancy, max(value) FILTER (WHERE kind = 'management_rate') AS mgmt,
  max(value) FILTER (WHERE kind = 'rental_tax_rate') AS rtax, max(value) FILTER (WHERE kind = 'opportunity_rate') AS opp
  FROM scenario_values),
ps AS (SELECT p.id, t.ordinal AS price_ordinal, t.value AS target, p.surface_m2 AS surface,
              CASE WHEN t.value IS NOT NULL THEN round_even(t.value * p.surface_m2, 0) ELSE p.price_eur END AS price,
              p.charges_yr_eur, p.taxe_fonciere_eur, p.insurance_yr_eur
       FROM property_specs p CROSS JOIN (SELECT DISTINCT ordinal, value FROM scenario_values WHERE kind = 'price_target') t),
pr AS (SELECT ps.*, price * (1 + r.notary) AS basis,
              charges_yr_eur + taxe_fonciere_eur + insurance_yr_eur + price * r.maint + price * r.wealth AS carry
       FROM ps CROSS JOIN r WHERE price IS NOT NULL AND surface IS NOT NULL)
SELECT id, price_ordinal, b.ordinal AS renovation_ordinal, price, round_even(price * r.notary, 0)::BIGINT AS notary, b.value AS renovation,
       round_even(price + price * r.notary + b.value, 0)::BIGINT AS all_in,
       round_even((price + price * r.notary + b.value) / surface, 0)::BIGINT AS all_in_per_m2
FROM pr CROSS JOIN r CROSS JOIN (SELECT DISTINCT ordinal, value FROM scenario_values WHERE kind = 'renovation_budget') b
