-- Alias lookup: every (kind, alias) owned by the coin with the greatest pos.
with cand as (
  select 'name' as kind, lower(name) as alias, name, pos from coins
  union all select 'tag', '#' || lower(symbol), name, pos from coins
  union all select 'tag', '#' || lower(name), name, pos from coins
)
select kind, alias, arg_max_null(name, pos) as coin, max(pos) as pos
from cand where alias is not null group by kind, alias
