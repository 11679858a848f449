WITH l AS (
  SELECT batch_id, pos, id,
         lower(concat_ws(' ', coalesce(condition, ''), array_to_string(coalesce(condition_signals, []), ' '),
                         array_to_string(coalesce(features, []), ' '), coalesce(notes, ''))) AS t
  FROM listing_store
), f AS (
  SELECT batch_id, pos, id,
         list_bool_or([contains(t, w) FOR w IN ['moulure', 'molding', 'boiserie', 'cheminée', 'fireplace', 'point de hongrie', 'versailles parquet', 'versailles/herringbone', 'herringbone parquet', 'haussmannien', 'haussmannian', 'pierre de taille', 'stuc', 'hauteur sous plafond', 'high ceiling', 'ceiling molding', 'ceiling rosette', 'rosette', 'casement window', 'espagnolette']]) AS period,
         list_bool_or([contains(t, w) FOR w IN ['rénové', 'renove', 'renovated', 'refait à neuf', 'refait a neuf', 'parfait état', 'perfect condition', 'très bon état', 'tres bon etat', 'entièrement rénové', 'entierement renove', 'clé en main', 'cle en main', 'turnkey', 'move-in ready', 'move in ready', 'récemment rénové', 'recemment renove', 'fraîchement rénové', 'showcase', 'designer-staged', 'designer staged', 'high-end', 'haut de gamme', 'premium', 'boffi', 'fresh white paint', 'renovated common areas']]) AS renovated,
         list_bool_or([contains(t, w) FOR w IN ['à rénover', 'a renover', 'à rafraîchir', 'a rafraichir', 'travaux à prévoir', 'travaux a prevoir', 'à moderniser', 'a moderniser', 'needs work', 'needs refresh', 'dated finishes', '1970s', 'rénovation à prévoir', 'renovation a prevoir', 'fixer', 'fixer-upper', 'cosmetic refresh', 'cosmetic work needed']]) AS needs_work
  FROM l
)
SELECT batch_id, pos, id,
       CASE WHEN period OR renovated OR needs_work
            THEN list_concat(CASE WHEN period THEN ['period-preserved'] ELSE [] END,
                             CASE WHEN renovated THEN ['renovated'] ELSE [] END,
                             CASE WHEN needs_work THEN ['needs-work'] ELSE [] END)
            ELSE ['unknown'] END AS renovation_tags
FROM f
