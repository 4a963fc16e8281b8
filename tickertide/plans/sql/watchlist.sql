-- First thirteen coins by pos minus the stable and staked ones.
select pos, id, symbol, name from (select * from coins order by pos limit 13)
where id not in ('usdv-dollar', 'tusdx', 'staked-aurum')
