-- The severity bands, each from its lowest dollar value.
case
    when fail_value_usd >= 1e7 then 'Critical'
    when fail_value_usd >= 1e6 then 'High'
    when fail_value_usd >= 1e5 then 'Medium'
    else 'Low'
end
