"""Faults of the catalog compared with reference SQL."""

from compare import assert_same_rows

from dimflow.plans.catalog import LIVE_CTES
from dimflow.plans.lineage import lin_step_levels
from dimflow.plans.validate import mapping_validate

# All kinds of faults but cycles.
FAULTS_SQL = f"""
WITH {LIVE_CTES},
s AS (SELECT DISTINCT mapping_key, folder_key, instance_key, instance_name, trans_name, instance_type, reusable FROM li WHERE mapping_key IS NOT NULL),
shared AS (SELECT DISTINCT s.instance_key, p.port_name FROM s JOIN li d ON d.mapping_key IS NULL AND d.folder_key = s.folder_key AND d.instance_name = s.trans_name
  JOIN lp p ON p.instance_key = d.instance_key WHERE s.reusable = 'YES' AND NOT EXISTS (SELECT 1 FROM lp WHERE lp.instance_key = s.instance_key)),
known AS (SELECT mapping_key, instance_name AS i, field_name AS f FROM s JOIN lf ON lf.folder_key = s.folder_key AND object_name = trans_name
    AND instance_type = CASE object_kind WHEN 'SOURCE' THEN 'Source Definition' ELSE 'Target Definition' END
  UNION SELECT mapping_key, instance_name, port_name FROM s JOIN (SELECT instance_key, port_name FROM lp UNION SELECT * FROM shared) USING (instance_key)
    WHERE instance_type NOT IN ('Source Definition', 'Target Definition')),
ends AS (SELECT mapping_key, from_instance || '.' || from_field || '->' || to_instance || '.' || to_field AS k, unnest([from_instance, to_instance]) AS i, unnest([from_field, to_field]) AS f FROM lc),
calls AS (SELECT DISTINCT s.*, port_key, unnest(regexp_extract_all(expression, '(?i):LKP\\.([A-Za-z0-9_]+) *\\(', 1)) AS name FROM s JOIN lp USING (instance_key))
SELECT DISTINCT mapping_key, 'CONNECTOR', k, i || '.' || f FROM ends ANTI JOIN known USING (mapping_key, i, f)
UNION SELECT mapping_key, 'PORT_TWICE', instance_key, upper(port_name) FROM s JOIN lp USING (instance_key) GROUP BY ALL HAVING count(*) > 1
UNION SELECT mapping_key, 'LOOKUP', port_key, name FROM calls WHERE NOT EXISTS (SELECT 1 FROM li WHERE instance_type ILIKE '%lookup%' AND upper(li.instance_name) = upper(name)
  AND (li.mapping_key = calls.mapping_key OR (li.mapping_key IS NULL AND li.folder_key = calls.folder_key)))
UNION SELECT mapping_key, 'TARGET_FIELD', field_key, instance_name FROM s JOIN lf ON lf.folder_key = s.folder_key AND object_kind = 'TARGET' AND object_name = trans_name AND nullable = 'NOTNULL'
  WHERE instance_type = 'Target Definition' AND NOT EXISTS (SELECT 1 FROM lc WHERE lc.mapping_key = s.mapping_key AND to_instance = instance_name AND to_field = field_name)
"""


def test_faults(spark, sf001):
    found = mapping_validate(spark, sf001).checkpoint()
    assert_same_rows(found.where("kind <> 'CYCLE'"), FAULTS_SQL, sf001)
    looped = {(r["mapping_key"], f"{r['mapping_key']}.{r['instance_name']}") for r in lin_step_levels(spark, sf001).where("in_cycle").collect()}
    assert {(r["mapping_key"], r["object_key"]) for r in found.where("kind = 'CYCLE'").collect()} == looped
