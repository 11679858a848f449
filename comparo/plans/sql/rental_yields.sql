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
       FROM ps CROSS JOIN r WHERE price IS NOT NULL AND surface IS NOT NULL),
g AS (SELECT pr.*, rt.ordinal AS rent_ordinal, rt.value * surface * 12 AS gross, r.* FROM pr CROSS JOIN r
      CROSS JOIN (SELECT DISTINCT ordinal, value FROM scenario_values WHERE kind = 'rent_eur_m2_month') rt),
e AS (SELECT *, gross * (1 - vacancy) AS effective FROM g),
f AS (SELECT *, effective * mgmt AS fee FROM e),
p AS (SELECT *, effective - fee - carry AS pre FROM f),
q AS (SELECT *, CASE WHEN pre > 0 THEN pre * (1 - rtax) ELSE pre END AS post FROM p)
SELECT id, price_ordinal, rent_ordinal, round_even(gross, 0)::BIGINT AS gross, round_even(effective, 0)::BIGINT AS effective,
       round_even(carry + fee, 0)::BIGINT AS cost, round_even(pre, 0)::BIGINT AS pre_tax, round_even(post, 0)::BIGINT AS post_tax,
       CAST(printf('%.2f', gross / basis * 100) AS DOUBLE) AS gross_yield_pct, CAST(printf('%.2f', pre / basis * 100) AS DOUBLE) AS net_yield_pct,
       CAST(printf('%.2f', post / basis * 100) AS DOUBLE) AS post_tax_yield_pct
FROM q
