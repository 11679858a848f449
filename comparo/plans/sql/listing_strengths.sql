SELECT batch_id, pos,
  list_concat(list_filter([
    CASE WHEN elevator THEN 'elevator' END,
    CASE WHEN floor >= 2 THEN 'high_floor' END,
    CASE WHEN contains(lower(coalesce(exposure, '')), 'double') THEN 'double_exposure' END,
    CASE WHEN contains(lower(coalesce(condition, '')), 'perfect') OR contains(lower(coalesce(condition, '')), 'renovated')
           OR contains(lower(coalesce(condition, '')), 'showcase') OR contains(lower(coalesce(condition, '')), 'good,') THEN 'good_condition' END,
    CASE WHEN year_built IS NOT NULL AND year_built <> 0 AND year_built < 1900 THEN 'period_building' END
  ], lambda x: x IS NOT NULL), coalesce(features[1:3], [])) AS strengths
FROM listing_store
