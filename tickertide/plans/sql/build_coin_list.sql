-- Top 100 coins by market-cap rank, renumbered.
select cast(row_number() over (order by market_cap_rank nulls last, pos) - 1 as integer) as pos,
  id, symbol, name, market_cap_rank
from coins order by market_cap_rank nulls last, pos limit 100
